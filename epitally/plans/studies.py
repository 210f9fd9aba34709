"""End-to-end study pipelines, from raw extracts to publication.

Each job runs all six stages and returns the study's main table. To run a single stage or resume an interrupted run,
pass the study's config to ``run_study``. The config builders also serve as templates for new studies.
"""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.design import FollowUp, RateDesign
from epitally.functions.parsing import DAY_FIRST_DATE
from epitally.operators import versions
from epitally.operators.derive import AgeGroupRule, QuintileRule
from epitally.operators.releases import compare_releases
from epitally.operators.standardise import Standardisation
from epitally.operators.table_one import TableOne
from epitally.plans import standard
from epitally.plans.processing import build_enrichment_config
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import table_path
from epitally.study import results
from epitally.study.programme import run_programme
from epitally.study.runner import run_study
from epitally.study.settings import (
    Batching,
    Censoring,
    ConditionChoice,
    Processing,
    Programme,
    Report,
    Study,
)


def study_young_people(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the study of dyslexia and hay fever in children and adults from CSV files; return published crude rates."""
    return results.PUBLISHED_CRUDE.load(
        run_study(spark, build_young_people_study(data_dir, out_dir))
    )


def study_deprivation_by_region(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the study of rosacea by practice-level deprivation and region; return subgroup inequality scores."""
    return results.SCORES.load(
        run_study(spark, build_deprivation_by_region_study(data_dir, out_dir))
    )


def study_linked_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link both source systems into one cohort and analyse all conditions; return published standardised rates."""
    return results.PUBLISHED_STANDARDISED.load(
        run_study(spark, build_linked_sources_study(data_dir, out_dir))
    )


def study_wide_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Analyse all of the several hundred conditions in a wide extract; return subgroup inequality scores."""
    return results.SCORES.load(
        run_study(spark, build_wide_extract_study(data_dir, out_dir))
    )


def study_revised_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a study before and after applying patient updates; return a comparison of the published rates.

    Both releases share a config and output directory. Only the extract is overwritten, which invalidates every stage.
    """
    out = OutputFolder(spark, out_dir)
    patients_df, updates_df = standard.read_tables(
        spark, data_dir, "patients", "patient_updates"
    )
    revised_df = versions.current_patients(
        versions.apply_updates(versions.as_initial_versions(patients_df), updates_df)
    )
    study = replace(
        build_linked_sources_study(data_dir, out.root),
        processing=Processing(extract=out.path("extract")),
    )
    release_dfs = []
    for extract_df in (versions.deduplicate_patients(patients_df), revised_df):
        out.write_parquet("extract", extract_df)
        release_dfs.append(results.PUBLISHED_STANDARDISED.load(run_study(spark, study)))
    return compare_releases(*release_dfs)


def studies_from_shared_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the linked, enriched cohort once and run two studies on it; return their published standardised rates."""
    published_dfs = (
        results.PUBLISHED_STANDARDISED.load(out)
        .select(F.lit(name).alias("study_name"), "*")
        .drop("dsr_var")
        for name, out in run_programme(
            spark, build_shared_cohort_programme(data_dir, out_dir)
        ).items()
    )
    return reduce(DataFrame.unionByName, published_dfs)


def build_shared_cohort_programme(
    data_dir: str, out_dir: str | None = None
) -> Programme:
    """Build the config for ``studies_from_shared_cohort``: 3 years by deprivation and 21 years by region."""

    def build_study(
        name: str, design: RateDesign, breakdown: str, column: str, threshold: int
    ) -> Study:
        return Study(
            name=name,
            design=design,
            groupings=(column,),
            standard_population=standard.lookup_file(data_dir, "standard_population"),
            standardisation=Standardisation({"Overall": (), breakdown: column}),
            censoring=Censoring(threshold),
            report=Report(
                TableOne((*standard.AGE_SEX, column)),
                ("Overall", column),
                ("Overall", breakdown),
            ),
        )

    vascular_design = replace(
        standard.BOTH_METRICS, conditions=("bd_any_stroke", "bd_any_heart_failure")
    )
    mid_years = replace(standard.TREND_YEARS, start=date(2000, 7, 1))
    long_run_design = RateDesign(
        standard.TREND_YEARS,
        mid_years,
        ("bd_any_stroke", "bd_asthma", "bd_type_2_diabetes"),
    )
    studies = (
        build_study(
            "vascular", vascular_design, "imd_quintile", "imd_quintile", threshold=10
        ),
        build_study(
            "long_run", long_run_design, "region", "health_region", threshold=5
        ),
    )
    return Programme(build_enrichment_config(data_dir), studies, out_dir)


def build_young_people_study(data_dir: str, out_dir: str | None = None) -> Study:
    """Build the config for ``study_young_people``.

    The split at age 18 does not align with the age bands, so its rates are not standardised.
    """
    group_cols = ("age_category", "sex", "imd_quintile", "ethnicity", "age_binary")
    standardisation = Standardisation(
        {"Overall": (), "imd_quintile": "imd_quintile", "ethnicity": "ethnicity"}
    )
    condition_map = standard.lookup_file(data_dir, "condition_map")
    return Study(
        out_dir=out_dir,
        processing=Processing(
            extract=table_path(data_dir, "extract_lines"),
            csv_columns=standard.CSV_COHORT_COLUMNS,
            conditions=ConditionChoice(
                ("Dyslexia", "Hay fever"), condition_map, first_key_only=True
            ),
            quintiles=QuintileRule(),
            age_split=AgeGroupRule(),
        ),
        design=replace(
            standard.BOTH_METRICS, follow_up=FollowUp(date_format=DAY_FIRST_DATE)
        ),
        groupings=(
            *group_cols,
            *(
                ("age_binary", column)
                for column in ("sex", "imd_quintile", "ethnicity")
            ),
        ),
        standard_population=standard.lookup_file(data_dir, "standard_population"),
        standardisation=standardisation,
        report=Report(
            TableOne(group_cols),
            ("Overall", *group_cols),
            tuple(standardisation.breakdowns),
        ),
    )


def build_deprivation_by_region_study(
    data_dir: str, out_dir: str | None = None
) -> Study:
    """Build the config for ``study_deprivation_by_region``. Quintile-by-region strata are too sparse to standardise."""
    group_cols = ("age_category", "sex", "imd_quintile", "health_region")
    standardisation = Standardisation(
        {"Overall": (), "imd_quintile": "imd_quintile", "region": "health_region"}
    )
    condition_map = standard.lookup_file(data_dir, "condition_map")
    return Study(
        out_dir=out_dir,
        processing=Processing(
            extract=table_path(data_dir, "aurum_extract"),
            conditions=ConditionChoice(
                ("Rosacea",), condition_map, keep_unmatched=True
            ),
            deprivation=(standard.lookup_file(data_dir, "practice_deprivation"),),
            quintiles=QuintileRule(source="imd_pracid"),
        ),
        design=standard.BOTH_METRICS,
        groupings=(*group_cols, ("imd_quintile", "health_region")),
        standard_population=standard.lookup_file(data_dir, "standard_population"),
        standardisation=standardisation,
        report=Report(
            TableOne(group_cols),
            ("Overall", *group_cols),
            tuple(standardisation.breakdowns),
        ),
    )


def build_linked_sources_study(data_dir: str, out_dir: str | None = None) -> Study:
    """Build the config for ``study_linked_sources``."""
    group_cols = ("age_category", "sex", "ethnicity", "health_region")
    return Study(
        out_dir=out_dir,
        processing=Processing(linked=standard.linked_sources(data_dir)),
        design=standard.BOTH_METRICS,
        groupings=standard.GROUPINGS,
        standard_population=standard.lookup_file(data_dir, "standard_population"),
        standardisation=standard.BREAKDOWNS,
        report=Report(
            TableOne(group_cols),
            ("Overall", *group_cols),
            ("Overall", "ethnicity", "region"),
        ),
    )


def build_wide_extract_study(
    data_dir: str, out_dir: str | None = None, strict: bool = False
) -> Study:
    """Build the config for ``study_wide_extract``. If ``strict``, unparseable follow-up dates fail the rates stage."""
    group_cols = ("age_category", "sex", "ethnicity", "health_region", "imd_quintile")
    breakdowns = {
        "Overall": (),
        "ethnicity": "ethnicity",
        "region": "health_region",
        "imd_quintile": "imd_quintile",
    }
    return Study(
        out_dir=out_dir,
        processing=Processing(
            extract=table_path(data_dir, "wide_extract_lines"),
            csv_columns=standard.WIDE_CSV_COLUMNS,
            quintiles=QuintileRule(),
        ),
        design=replace(standard.BOTH_METRICS, follow_up=FollowUp(strict=strict)),
        groupings=group_cols,
        batching=Batching(size=512, sparse=True),
        standard_population=standard.lookup_file(data_dir, "standard_population"),
        standardisation=Standardisation(breakdowns),
        report=Report(
            TableOne(group_cols), ("Overall", *group_cols), tuple(breakdowns)
        ),
    )
