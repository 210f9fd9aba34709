"""Jobs that process crude count files received from external studies. Duplicate rows are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.labels import publication_label
from epitally.operators import disparity, received
from epitally.operators.disclosure import censor_crude, censor_standardised
from epitally.operators.rates import MEASURE_COLUMNS, with_rates
from epitally.operators.received import RECEIVED_KEY, STUDY_KEY
from epitally.operators.standardise import STANDARDISED_MEASURE_COLUMNS
from epitally.plans import standard
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import materialise, read_table

SELECTED_GROUPS = ("IMD_QUINTILE", "ETHNICITY", "REGION")


def poisson_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rates per 100,000 and 95% confidence limits (exact below ten cases, otherwise Byar's) to received counts."""
    return with_rates(_counts(spark, data_dir))


def split_stratum_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each received subgroup label into its age-sex stratum and remainder, as parsed for standardisation."""
    return received.split_labels(_counts(spark, data_dir))


def standardise_stored_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and write age-sex-standardised rates for each study, using only its received counts."""
    return _write_sorted_by_study(
        OutputFolder(spark, out_dir),
        "standardised",
        _compute_standardised_rates(spark, data_dir).drop("n_cases"),
    )


def publish_stored_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the received counts with rates and readable condition labels, suppressing counts of ten or fewer."""
    labelled_df = _add_condition_labels(
        censor_crude(with_rates(_counts(spark, data_dir))), MEASURE_COLUMNS
    )
    return _write_sorted_by_study(
        OutputFolder(spark, out_dir), "publish/crude", labelled_df
    )


def publish_standardised_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each study's standardised rates, suppressing rates and variances based on ten or fewer cases."""
    censored_df = censor_standardised(
        _compute_standardised_rates(spark, data_dir),
        figures=STANDARDISED_MEASURE_COLUMNS,
    )
    labelled_df = _add_condition_labels(censored_df, STANDARDISED_MEASURE_COLUMNS)
    return _write_sorted_by_study(
        OutputFolder(spark, out_dir), "publish/standardised", labelled_df
    )


def marginal_numerators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the received numerators over age and sex to get the case count for each standardised rate."""
    return received.sum_out_age_and_sex(_counts(spark, data_dir))


def marginal_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each subgroup's age-sex counts sum to its total. A mismatch indicates missing or altered rows."""
    return received.check_margins(_counts(spark, data_dir))


def mean_ratios_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the subgroup-to-overall rate ratios across conditions and dates, per study, metric and grouping."""
    ratios = disparity.ratios_to_overall(
        materialise(_compute_standardised_rates(spark, data_dir)), scope=STUDY_KEY
    )
    return disparity.mean_ratios(ratios, [*STUDY_KEY, "metric", "group_name"])


def disparity_selected_groups(
    spark: SparkSession, data_dir: str, groups: Sequence[str] = SELECTED_GROUPS
) -> DataFrame:
    """Compute rate ratios and z-scores for the subgroups of ``groups``, relative to each study's overall rate."""
    rates = materialise(_compute_standardised_rates(spark, data_dir))
    scores = disparity.with_scores(
        disparity.ratios_to_overall(rates, groups, STUDY_KEY)
    )
    return scores.select(
        *RECEIVED_KEY, "rate", "ratio", "se_log_ratio", *disparity.SCORE_COLUMNS
    )


def pool_study_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled rates and confidence limits by summing counts across studies rather than averaging rates."""
    return with_rates(received.pool_studies(_counts(spark, data_dir)))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return received.deduplicate_counts(read_table(spark, data_dir, "study_counts"))


def _compute_standardised_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, standard_population = standard.read_tables(
        spark, data_dir, "study_counts", "standard_population"
    )
    return received.standardise_received(
        received.deduplicate_counts(counts), standard_population
    )


def _add_condition_labels(
    rates: DataFrame, measure_columns: Sequence[str]
) -> DataFrame:
    """Add ``condition_label``, keeping ``condition_name`` in the key because labels may not be unique."""
    return rates.select(
        *RECEIVED_KEY,
        publication_label("condition_name").alias("condition_label"),
        *measure_columns
    )


def _write_sorted_by_study(out: OutputFolder, name: str, df: DataFrame) -> DataFrame:
    """Write Parquet partitioned by metric, with each file holding a sorted range of studies.

    Queries for a single study can then skip data using Parquet statistics, whereas partitioning by study would create
    millions of small files. An empty-string partition value is read back as null, so null metrics are restored to ''.
    """
    repartitioned_df = df.repartitionByRange(
        "metric", *STUDY_KEY, "condition_name", "group_name", "subgroup"
    )
    written_df = out.write_parquet(
        name,
        repartitioned_df.sortWithinPartitions("metric", *STUDY_KEY),
        partition_by=["metric"],
    )
    return written_df.fillna("", ["metric"])
