"""Run a single stage of a study, or all of its stale stages."""

import logging
from functools import partial

from pyspark.sql import SparkSession

from epitally.operators.standardise import (
    standardise,
    parse_crude_strata,
    with_case_counts,
)
from epitally.session import run_concurrently
from epitally.sources.lookups import read_census
from epitally.sources.outputs import OutputFolder, temporary_folder
from epitally.study import results
from epitally.study.batches import BatchedCohort
from epitally.study.gather import StoredCohort
from epitally.study.lineage import Lineage, Stage
from epitally.study.process import COHORT, build_cohort
from epitally.study.settings import Study

logger = logging.getLogger(__name__)

STAGES = ("process", "rates", "standardise", "compare", "censor", "report")


def process(out: OutputFolder, study: Study) -> None:
    """Build the cohort from the raw extracts."""
    build_cohort(out, study.processing, study.design.follow_up.date_format)
    if study.batching.column_files:
        _build_batched_cohort(out, study).write_column_files(
            study.crude_groupings, study.design.follow_up
        )


def rates(out: OutputFolder, study: Study) -> None:
    """Compute crude incidence and prevalence from the cohort."""
    with temporary_folder(out.spark) as work_dir:
        _build_batched_cohort(out, study, work_dir).write_crude_rates(
            study.design, study.crude_groupings, typed=True
        )


def standardise_rates(out: OutputFolder, study: Study) -> None:
    """Standardise the crude rates by age and sex."""
    census = read_census(out.spark, study.standard_population)
    strata = parse_crude_strata(results.CRUDE.load(out), study.standardisation)
    results.STANDARDISED.store(
        out,
        standardise(strata, census, study.standardisation, study.design.scale),
        typed=True,
    )


def compare(out: OutputFolder, study: Study) -> None:
    """Score each subgroup's standardised rate against the overall rate."""
    results.write_scores(
        out,
        results.STANDARDISED.load(out),
        study.comparison,
        study.design.dates,
        typed=True,
    )


def censor(out: OutputFolder, study: Study) -> None:
    """Publish copies of the rate tables as a single release, with small counts suppressed."""
    crude_df = results.CRUDE.load(out)
    threshold = study.censoring.threshold
    tables = {results.PUBLISHED_CRUDE: results.censor_crude_rates(crude_df, threshold)}
    if study.censoring.standardised:
        rates_with_counts = with_case_counts(
            results.STANDARDISED.load(out), crude_df, study.standardisation
        )
        tables[results.PUBLISHED_STANDARDISED] = results.censor_standardised_rates(
            rates_with_counts, threshold
        )
    results.publish(
        out, tables, [results.PUBLISHED_STANDARDISED], study.censoring.view_prefix
    )


def report(out: OutputFolder, study: Study) -> None:
    """Write the descriptive table and the chart series."""

    def write_descriptive_table() -> None:
        if study.report.table_one:
            with temporary_folder(out.spark) as work_dir:
                results.write_table_one(
                    out,
                    StoredCohort(_cohort_path(out, study), work_dir).rows,
                    study.report.table_one,
                )

    def write_chart_data() -> None:
        if datasets := results.read_chart_datasets(out, study.censoring.threshold):
            results.write_chart_series(out, datasets, study.report)

    run_concurrently(out.spark, write_descriptive_table, write_chart_data)


def run_study(
    spark: SparkSession, study: Study, stage: str | None = None, onwards: bool = False
) -> OutputFolder:
    """Run all stale stages, or only ``stage`` if given. With ``onwards``, also run every stage after it.

    A stage reads only the study's inputs and the outputs of upstream stages, so each can be rerun or resumed
    independently. Raises ``StaleTableError`` if those outputs are stale relative to the inputs, the settings or each
    other. Returns the output folder.
    """
    out = OutputFolder(spark, study.out_dir)
    stages = _stages(out, study)
    lineage, stage_names = Lineage(
        spark, stages, partial(results.table_path, out)
    ), list(stages)
    if stage is not None:
        if stage not in stages:
            raise ValueError(
                f"unknown stage {stage!r}; this study's stages are {', '.join(stages)}"
            )
        stage_names = stage_names[stage_names.index(stage) :] if onwards else [stage]

    def run_stages(*ordered_names: str) -> None:
        for name in filter(stage_names.__contains__, ordered_names):
            if reasons := ["it was asked for"] if stage else lineage.faults(name):
                logger.info(
                    "stage %s runs in %s, as %s", name, out.root, "; ".join(reasons)
                )
                lineage.run(name)
                continue
            logger.info("stage %s is up to date in %s", name, out.root)
            if name == "censor":
                results.get_publication(
                    out, _tables_to_publish(study), study.censoring.view_prefix
                ).announce()

    run_stages("process", "rates", "standardise")
    run_concurrently(
        spark, partial(run_stages, "compare"), partial(run_stages, "censor", "report")
    )
    return out


def study_status(spark: SparkSession, study: Study) -> dict[str, list[str]]:
    """Return the reasons ``run_study`` would run each stage (empty if up to date), without writing anything."""
    out = OutputFolder(spark, study.out_dir)
    return Lineage(
        spark, _stages(out, study), partial(results.table_path, out)
    ).status()


def _stages(out: OutputFolder, study: Study) -> dict[str, Stage]:
    """Define the stages and their dependencies. Batching settings are not tracked, as they do not affect results."""
    if (study.processing is None) == (study.cohort is None):
        raise ValueError("a study needs either processing or a finished cohort")
    design = study.design
    crude = results.CRUDE.name
    standardised = results.STANDARDISED.name
    cohort_tables, cohort_files = (
        ([], [study.cohort]) if study.cohort else ([COHORT], [])
    )
    published = [tables.name for tables in _tables_to_publish(study)]
    has_table_one = study.report.table_one is not None
    stages = {
        "process": study.processing
        and Stage(
            partial(process, out, study),
            files=study.processing.input_paths,
            writes=[COHORT],
            settings={
                "processing": study.processing,
                "date_format": design.follow_up.date_format,
            },
        ),
        "rates": Stage(
            partial(rates, out, study),
            files=cohort_files,
            reads=cohort_tables,
            writes=[crude],
            settings={"design": design, "groupings": study.crude_groupings},
        ),
        "standardise": Stage(
            partial(standardise_rates, out, study),
            files=[study.standard_population.path],
            reads=[crude],
            writes=[standardised],
            settings={
                "standardisation": study.standardisation,
                "standard_population": study.standard_population,
                "scale": design.scale,
            },
        ),
        "compare": Stage(
            partial(compare, out, study),
            reads=[standardised],
            writes=[
                results.SCORES.name,
                results.MEAN_RATIOS_BY_DATE,
                results.MEAN_RATIOS_OVERALL,
            ],
            settings={
                "comparison": study.comparison,
                "calendars": [design.incidence, design.prevalence],
            },
        ),
        "censor": Stage(
            partial(censor, out, study),
            reads=[crude, standardised][: len(published)],
            writes=published,
            settings={"censoring": study.censoring},
        ),
        "report": Stage(
            partial(report, out, study),
            files=cohort_files if has_table_one else [],
            reads=[
                *(cohort_tables if has_table_one else []),
                crude,
                standardised,
                *published,
            ],
            writes=[
                results.CHART_SERIES,
                *([results.TABLE_ONE] if has_table_one else []),
            ],
            settings={"report": study.report},
        ),
    }
    return {name: stage for name, stage in stages.items() if stage}


def _tables_to_publish(study: Study) -> list[results.PublishedTables]:
    return [
        results.PUBLISHED_CRUDE,
        *([results.PUBLISHED_STANDARDISED] if study.censoring.standardised else []),
    ]


def _cohort_path(out: OutputFolder, study: Study) -> str:
    return study.cohort or out.finished_path(COHORT)


def _build_batched_cohort(
    out: OutputFolder, study: Study, work_dir: OutputFolder | None = None
) -> BatchedCohort:
    return BatchedCohort(
        out, _cohort_path(out, study), study.batching, study.design.conditions, work_dir
    )
