"""A study's result tables, and the steps that derive downstream tables from upstream ones.

Only censored tables are written to a release. Censoring is part of the query plan that writes them, so even an
interrupted run cannot expose small counts.
"""

import logging
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.operators import disclosure, disparity, table_one
from epitally.operators.charts import build_chart_series
from epitally.operators.rates import MEASURE_COLUMNS, RATE_KEY
from epitally.operators.standardise import STANDARDISED_MEASURE_COLUMNS
from epitally.session import run_concurrently
from epitally.sources.folders import WorkFolder, exists
from epitally.sources.outputs import OutputFolder
from epitally.sources.publication import PUBLISHED_DIR, Publication
from epitally.sources.tables import table_signature, write_parquet
from epitally.study.lineage import StaleTableError, read_manifest
from epitally.study.settings import Report

logger = logging.getLogger(__name__)

_COLUMN_TYPES = {
    **dict.fromkeys(RATE_KEY, "STRING"),
    "period_date": "DATE",
    "numerator": "BIGINT",
}

# The leading underscore makes readers of the parent folder skip this path.
_TYPED = "_typed"


@dataclass(frozen=True)
class RateTables:
    """A pair of CSV tables, ``metric=incidence`` and ``metric=prevalence``, that are committed together."""

    name: str
    figures: Sequence[str]

    def store(
        self, out: OutputFolder, rates_df: DataFrame, typed: bool = False
    ) -> DataFrame:
        """Overwrite both tables and return the written rows.

        ``typed`` adds a Parquet copy partitioned by group, so downstream stages can skip CSV parsing and prune
        partitions. The copy is nested in the tables' folder, so it is always removed with them.
        """
        rates_df = rates_df.selectExpr(*RATE_KEY, *self.figures)
        if not typed:
            return out.write_csv(self.name, rates_df, partition_by=["metric"])
        staging_dir = WorkFolder(out.spark, out.root, f"_draft_{uuid.uuid4().hex}")
        try:
            out.write_csv(
                self.name,
                write_parquet(rates_df, f"{staging_dir.path}/rates", ["group_name"]),
                ["metric"],
            )
            staging_dir.hand_over("rates", out.path(self.typed_name))
        finally:
            staging_dir.remove()
        return self.load(out)

    def load(self, out: OutputFolder) -> DataFrame:
        """Read both tables, raising an error if they are incomplete or missing a column."""
        column_types = {
            name: _COLUMN_TYPES.get(name, "DOUBLE")
            for name in (*RATE_KEY, *self.figures)
        }
        if not (out.has(self.name) and out.has(self.typed_name)):
            return out.read_csv(self.name, column_types)
        reader = out.spark.read.schema(", ".join(map(" ".join, column_types.items())))
        return reader.parquet(out.path(self.typed_name)).selectExpr(*column_types)

    @property
    def typed_name(self) -> str:
        """The name of the Parquet copy."""
        return f"{self.name}/{_TYPED}/rates"


@dataclass(frozen=True)
class PublishedTables:
    """Censored rate tables, stored in an output folder's published releases."""

    tables: RateTables

    @property
    def name(self) -> str:
        """The relative path of the tables under the publication's link."""
        return f"{PUBLISHED_DIR}/{self.tables.name}"

    @property
    def figures(self) -> Sequence[str]:
        """The measure (non-key) columns."""
        return self.tables.figures

    def store(self, out: OutputFolder, rates_df: DataFrame) -> DataFrame:
        """Publish a release that replaces these tables and carries over any others. Return the written rows."""
        unchanged = {
            other: other.load(out)
            for other in _PUBLISHED_TABLES
            if other != self and is_stored(out, other.name)
        }
        return publish(out, {self: rates_df, **unchanged})[0]

    def load(self, out: OutputFolder) -> DataFrame:
        """Read the tables from the current release. The result stays readable after the next release is published."""
        return self.tables.load(Publication(out).require_current())


CRUDE = RateTables("crude", MEASURE_COLUMNS)
STANDARDISED = RateTables("standardised", STANDARDISED_MEASURE_COLUMNS)
SCORES = RateTables(
    "disparity/scores", ("rate", "ratio", "expected_rate", *disparity.SCORE_COLUMNS)
)
PUBLISHED_CRUDE = PublishedTables(CRUDE)
PUBLISHED_STANDARDISED = PublishedTables(STANDARDISED)
_PUBLISHED_TABLES = (PUBLISHED_CRUDE, PUBLISHED_STANDARDISED)

MEAN_RATIOS_BY_DATE = "disparity/mean_ratios_by_date"
MEAN_RATIOS_OVERALL = "disparity/mean_ratios_overall"
TABLE_ONE = "report/table1"
CHART_SERIES = "report/chart_series"

CHART_DATASETS = {
    "crude": CRUDE,
    "published_crude": PUBLISHED_CRUDE,
    "standardised": STANDARDISED,
    "published_standardised": PUBLISHED_STANDARDISED,
}


def table_path(out: OutputFolder, name: str) -> str:
    """Return the path of an output table. Published tables resolve to the current release."""
    folder, _, table = name.partition("/")
    release = Publication(out).current() if folder == PUBLISHED_DIR else None
    return release.path(table) if release else out.path(name)


def is_stored(out: OutputFolder, name: str) -> bool:
    """Return whether the table, published or not, exists and has a ``_SUCCESS`` marker."""
    return exists(out.spark, f"{table_path(out, name)}/_SUCCESS")


def get_publication(
    out: OutputFolder, targets: Iterable[PublishedTables], view_prefix: str | None
) -> Publication:
    """Return the folder's publication, with a view over each target's Parquet copy if ``view_prefix`` is set."""
    views = (
        {
            view_prefix + target.tables.name: target.tables.typed_name
            for target in targets
        }
        if view_prefix
        else None
    )
    return Publication(out, views=views)


def publish(
    out: OutputFolder,
    rates: Mapping[PublishedTables, DataFrame],
    typed: Collection[PublishedTables] = (),
    view_prefix: str | None = None,
) -> list[DataFrame]:
    """Publish a new release containing only the given censored tables, and return the written tables.

    Tables listed in ``typed`` or exposed through a view also get a Parquet copy.
    """
    with get_publication(out, rates, view_prefix).next_version() as release:
        writes = (
            partial(
                target.tables.store,
                release,
                rates[target],
                target in typed or bool(view_prefix),
            )
            for target in rates
        )
        return run_concurrently(out.spark, *writes)


def require_same_run(out: OutputFolder) -> None:
    """Raise ``StaleTableError`` if the folder's standardised rates were not derived from its crude rates.

    The check only applies if at least one of the two has a manifest from a study run.
    """
    crude, standardised = (
        read_manifest(out.spark, out.path(tables.name))
        for tables in (CRUDE, STANDARDISED)
    )
    input_signature = standardised and standardised["inputs"].get(CRUDE.name)
    if (crude or standardised) and input_signature != table_signature(
        out.spark, out.finished_path(CRUDE.name)
    ):
        raise StaleTableError(
            f"the standardised rates in {out.root} were not made from its crude rates"
        )


def write_scores(
    out: OutputFolder,
    standardised_df: DataFrame,
    comparison: disparity.Comparison,
    dates: Sequence[date] | None = None,
    typed: bool = False,
) -> DataFrame:
    """Write the subgroup scores and their mean ratios, by date and overall. Return the written scores.

    ``standardised_df`` is scanned several times, so it should be materialised first.
    """
    scores_df = SCORES.store(
        out, disparity.score_subgroups(standardised_df, comparison), typed
    )
    run_concurrently(
        out.spark,
        lambda: write_mean_ratios(out, disparity.mean_ratios(scores_df), dates),
        lambda: out.write_csv(
            MEAN_RATIOS_OVERALL,
            disparity.mean_ratios(scores_df, ["metric", "group_name"]),
        ),
    )
    return scores_df


def write_mean_ratios(
    out: OutputFolder, mean_ratios_df: DataFrame, dates: Sequence[date] | None = None
) -> None:
    """Write the mean ratios, pivoted to one column per date."""
    out.write_csv(MEAN_RATIOS_BY_DATE, disparity.pivot_by_date(mean_ratios_df, dates))


def censor_crude_rates(
    crude_df: DataFrame, threshold: int = disclosure.SUPPRESSION_THRESHOLD
) -> DataFrame:
    """Apply small-count suppression and publication names to crude rates."""
    return disclosure.with_publication_names(
        disclosure.censor_crude(crude_df, threshold)
    )


def censor_standardised_rates(
    rates_df: DataFrame, threshold: int = disclosure.SUPPRESSION_THRESHOLD
) -> DataFrame:
    """Apply small-count suppression and publication names to standardised rates, which must include ``n_cases``."""
    return disclosure.with_publication_names(
        disclosure.censor_standardised(rates_df, threshold)
    )


def write_table_one(
    out: OutputFolder, cohort: DataFrame, layout: table_one.TableOne
) -> DataFrame:
    """Write the descriptive table (Table 1) as a print-ready CSV file, and return it with every cell populated."""
    layout = layout.for_cohort(cohort)
    formatted_df = table_one.format_table(cohort, layout)
    out.write_sheet(TABLE_ONE, table_one.render_rows(formatted_df, layout))
    return formatted_df.drop("leads")


def write_chart_series(
    out: OutputFolder, datasets: Mapping[str, DataFrame], report: Report
) -> DataFrame:
    """Write and return the chart series for the report's groups. ``datasets`` uses the keys of ``CHART_DATASETS``."""
    filtered_datasets = {}
    for name, rates_df in datasets.items():
        groups = (
            report.crude_groups
            if CHART_DATASETS[name].figures == MEASURE_COLUMNS
            else report.standardised_groups
        )
        filtered_datasets[name] = rates_df.filter(F.expr("group_name").isin(*groups))
    return out.write_csv(CHART_SERIES, build_chart_series(filtered_datasets))


def read_chart_datasets(
    out: OutputFolder, threshold: int | None = None
) -> dict[str, DataFrame]:
    """Read the rate tables available for charting. Missing tables are skipped with a warning.

    If the release's ``threshold`` is given, censoring is reapplied to the few charted groups of the large crude table,
    which is cheaper than reading its published version.
    """
    available = {
        name: tables
        for name, tables in CHART_DATASETS.items()
        if is_stored(out, tables.name)
    }
    for name in CHART_DATASETS.keys() - available.keys():
        logger.warning(
            "no charts of the set %s: %s has no finished table",
            name,
            out.path(CHART_DATASETS[name].name),
        )
    recensor = threshold is not None and available.keys() >= {
        "crude",
        "published_crude",
    }
    datasets = {
        name: tables.load(out)
        for name, tables in available.items()
        if not (recensor and tables == PUBLISHED_CRUDE)
    }
    return (
        datasets | {"published_crude": censor_crude_rates(datasets["crude"], threshold)}
        if recensor
        else datasets
    )
