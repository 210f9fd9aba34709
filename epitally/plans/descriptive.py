"""Jobs that compute descriptive statistics. In two-group comparisons, patients with an asthma date are 'exposed'."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.labels import stratum_label
from epitally.functions.parsing import parse_date, parse_integer
from epitally.operators import describe
from epitally.operators.conditions import unpivot_condition_events
from epitally.operators.distributions import exact_quantiles, histogram
from epitally.operators.table_one import TableOne
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import materialise, read_table
from epitally.study.results import write_table_one

DEMOGRAPHICS = ("age_category", "sex", "ethnicity", "health_region")
MEASUREMENTS = ("bmi", "age")
EXPOSURE_GROUPS = ("exposed", "unexposed")
TABLE_ONE = TableOne(categorical=DEMOGRAPHICS, numeric=("bmi",))


def report_table1(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the formatted Table 1 (demographics and BMI) for the whole cohort."""
    table = write_table_one(
        OutputFolder(spark, out_dir), read_table(spark, data_dir, "patients"), TABLE_ONE
    )
    return table.toDF("variable_name", "level_name", "missing_text", "count_text")


def report_table1_two_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the formatted Table 1 stratified by exposure group, with a p-value for each variable."""
    layout = replace(TABLE_ONE, group="exposure", groups=EXPOSURE_GROUPS)
    table = write_table_one(
        OutputFolder(spark, out_dir),
        _read_patients_with_exposure(spark, data_dir),
        layout,
    )
    summary_cols = [
        f"{group}_{suffix}"
        for group in EXPOSURE_GROUPS
        for suffix in ("missing", "count")
    ]
    return table.toDF("variable_name", "level_name", *summary_cols, "p_value")


def table1_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, percentages and missingness of demographics and deprivation decile by exposure group."""
    counts = describe.level_counts(
        _read_patients_with_exposure(spark, data_dir),
        [*DEMOGRAPHICS, "imd_decile"],
        "exposure",
    )
    return describe.categorical_summary(counts).withColumnRenamed(
        "group_label", "exposure"
    )


def table1_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, exact median and range of BMI and age by exposure group."""
    summary = describe.numeric_summary(
        _read_patients_with_exposure(spark, data_dir), MEASUREMENTS, "exposure"
    )
    return summary.withColumnRenamed("group_label", "exposure")


def table1_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of each demographic variable against exposure; ``sex_binary`` includes only F and M."""
    cohort = _read_patients_with_exposure(spark, data_dir).selectExpr(
        "*", "IF(sex IN ('F', 'M'), sex, NULL) AS sex_binary"
    )
    variables = [*DEMOGRAPHICS, "sex_binary"]
    return describe.chi_square_tests(
        describe.level_counts(cohort, variables, "exposure"), variables, EXPOSURE_GROUPS
    )


def table1_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two-sample t-tests comparing mean BMI and mean age between exposure groups."""
    moments = materialise(
        describe.moments(
            _read_patients_with_exposure(spark, data_dir), MEASUREMENTS, "exposure"
        )
    )
    tests = describe.t_tests(moments, MEASUREMENTS, EXPOSURE_GROUPS)
    return tests.withColumnsRenamed({"n_first": "n_exposed", "n_second": "n_unexposed"})


def condition_association_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association of each condition (ever recorded) with demographics, deprivation and practice."""
    variables = [*DEMOGRAPHICS, "imd_decile", "practice_id"]
    return describe.screen_conditions(
        read_table(spark, data_dir, "patients"), variables
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary of follow-up days by region and sex, for a box plot."""
    keys = ["health_region", "sex"]
    days = F.datediff(parse_date("end_date"), parse_date("index_date")).alias("days")
    durations = read_table(spark, data_dir, "patients").select(
        *(stratum_label(name).alias(name) for name in keys), days
    )
    quantiles = {
        "min_days": 0,
        "q1_days": 0.25,
        "median_days": 0.5,
        "q3_days": 0.75,
        "max_days": 1,
    }
    return exact_quantiles(durations, keys, "days", quantiles)


def histogram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of days from cohort entry to each incident diagnosis, by condition and sex."""
    patients = read_table(spark, data_dir, "patients").withColumn(
        "entry", parse_date("index_date")
    )
    events = unpivot_condition_events(patients, ["sex", "entry"]).selectExpr(
        "*", "datediff(event_date, entry) AS days"
    )
    return histogram(
        events.filter("days > 0"), ["condition_name"], ["sex"], "days", bins=30
    )


def _read_patients_with_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    exposed, unexposed = EXPOSURE_GROUPS
    exposure = F.when(F.isnull(parse_date("bd_asthma")), unexposed).otherwise(exposed)
    return read_table(spark, data_dir, "patients").withColumns(
        {"exposure": exposure, "age": parse_integer("age")}
    )
