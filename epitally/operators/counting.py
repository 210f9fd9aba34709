"""Aggregate cases and person-time for all conditions, strata and periods in a single pass over a cohort.

**Definitions.** A row is followed up from its index date I to its end date E; V is a condition's first recorded date.

* On a prevalence date D it is under follow-up if I <= D <= E, and a case if also V <= D.
* In an incidence period [S, N) it is at risk if I < N, E >= S, and V is null or (V >= S and V > I). It then
  contributes min(E, V, N) - max(I, S) days, and is a case if V < N, even after E.

**Method.** Conditions are sparse, so the cohort is not cross joined with them. Each patient produces one *baseline*
onset row, which counts all their follow-up, and one onset row per recorded condition, which subtracts the time after
onset. These are aggregated map-side to the finest cells of the strata, so shuffle size depends on the number of cells
rather than on the number of patients or on data skew. Only then is the baseline added to every condition and each
cell rolled up into every grouping. All sums are integers, so results do not depend on aggregation order.

**Result.** One row per metric, condition, stratum and period, with

* ``numerator``: the number of cases;
* ``exposure``: days at risk for incidence, rows under follow-up for prevalence;
* ``period_days``: the period length, 1 for prevalence;
* ``n_other``: rows not at risk, 0 for prevalence;
* ``n_rows``: total rows in the stratum.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.design import WHOLE_COHORT, Calendar, FollowUp, RateDesign, Strata
from epitally.functions.columns import (
    column,
    parse_expressions,
    get_name_by_index,
    quote_identifier,
    require_columns,
)
from epitally.functions.labels import stratum_label
from epitally.functions.parsing import as_date
from epitally.operators import sparse
from epitally.operators.conditions import condition_columns, unpivot_dates
from epitally.operators.period_sums import epoch_day_bounds, choose_period_aggregator

ADDITIVE_COLUMNS = ("n_rows", "numerator", "exposure", "n_other")

# Conditions are numbered from 1. The baseline is condition 0, which every patient has with an onset before any date.
_BASELINE = 0
_MIN_DAY_SENTINEL = -10_000_000

# Above this many conditions, pre-aggregating cells to strata before replicating baselines is worth the extra shuffle.
_MAX_CELL_REPLICATION = 32


class CaseCounter:
    """Count cases in two stages, so a streaming query can keep the first stage's partial aggregates as state.

    The constructor uses only the schema of ``cohort``, to find the conditions and validate the required columns. The
    cohort may be in wide or sparse format.
    """

    def __init__(self, cohort: DataFrame, design: RateDesign) -> None:
        self.design = design
        self._is_sparse = sparse.is_sparse(cohort)
        available_conditions = (
            sparse.sparse_conditions(cohort)
            if self._is_sparse
            else condition_columns(cohort)
        )
        self.conditions = list(
            available_conditions if design.conditions is None else design.conditions
        )
        self._periods = choose_period_aggregator(design)
        date_columns = [
            *design.follow_up.columns,
            *([] if self._is_sparse else self.conditions),
        ]
        require_columns(cohort, date_columns, "the cohort")

    def tally(
        self,
        cohort: DataFrame,
        cell_columns: Sequence[str] = (),
        weight: str | None = None,
    ) -> DataFrame:
        """Aggregate to one cell per combination of ``cell_columns``. ``weight`` names a column of small integers."""
        require_columns(cohort, cell_columns, "the cohort")
        follow_up = self.design.follow_up
        intervals = cohort.withColumns(
            {
                "_entry": F.unix_date(
                    as_date(cohort, follow_up.index_column, follow_up.date_format)
                ),
                "_exit": F.unix_date(
                    as_date(cohort, follow_up.end_column, follow_up.date_format)
                ),
                "_weight": column(weight) if weight else F.lit(1),
            }
        )
        onsets = self._records(
            intervals, [*cell_columns, "_entry", "_exit", "_weight"]
        ).selectExpr(
            "*",
            f"_condition = {_BASELINE} AS _baseline",
            f"IF(_condition = {_BASELINE}, _weight, -_weight) AS _sign",
            f"IF(_condition = {_BASELINE}, {_MIN_DAY_SENTINEL}, unix_date(_recorded)) AS _onset",
        )
        return self._periods.add_up(
            onsets, [*map(quote_identifier, cell_columns), "_condition"]
        )

    def finish(
        self, partial_sums: DataFrame, strata: Strata = WHOLE_COHORT
    ) -> DataFrame:
        """Roll up the output of ``tally`` into final counts. Its cells must be at least as granular as the strata."""
        measures = self._periods.measures
        if not strata.keys:
            partial_sums = partial_sums.unionByName(
                self._periods.nothing(partial_sums.sparkSession),
                allowMissingColumns=True,
            )
        keys = [*map(quote_identifier, strata.keys), "_condition"]
        target_conditions = f"IF(_condition > {_BASELINE}, array(_condition), {self._condition_numbers()})"
        sum_exprs = parse_expressions(*(f"sum({name}) AS {name}" for name in measures))
        sums = partial_sums.select(
            *stratum_keys(strata),
            *parse_expressions("_condition", *self._periods.keys, *measures),
        )
        if len(self.conditions) > _MAX_CELL_REPLICATION:
            sums = sums.groupBy(*keys, *self._periods.keys).agg(*sum_exprs)
        sums = sums.withColumn("_condition", F.expr(f"explode({target_conditions})"))
        sums = sums.groupBy(*keys, *self._periods.keys).agg(*sum_exprs)
        return (
            self._periods.by_period(sums, keys)
            .withColumns(self._condition_names())
            .drop("_condition")
        )

    def _records(self, intervals: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return a baseline row per patient, plus a row with the ``_recorded`` date of each ``_condition``."""
        if self._is_sparse:
            return sparse.unpivot_records(
                intervals, keep_columns, self.conditions, self._meets_study()
            )
        return unpivot_dates(
            intervals,
            keep_columns,
            self.conditions,
            self.design.follow_up.date_format,
            self._meets_study(),
        )

    def _meets_study(self) -> str:
        """Return a SQL predicate for follow-up overlapping the study window; other rows' conditions have no effect."""
        bounds = epoch_day_bounds(self.design.incidence) + epoch_day_bounds(
            self.design.prevalence
        )
        return f"_entry <= {max(bounds)} AND _exit >= {min(bounds)}"

    def _condition_numbers(self) -> str:
        """Return SQL for the array 1 to n, sliced because ``sequence(1, 0)`` counts down instead of being empty."""
        return f"slice(sequence(0, {len(self.conditions)}), 2, {len(self.conditions)})"

    def _condition_names(self) -> dict[str, Column]:
        return {"condition_name": get_name_by_index(self.conditions, "_condition - 1")}


class PairCounter(CaseCounter):
    """Count co-occurring pairs of conditions, using the later of the two recorded dates as the onset.

    Results have ``first_condition`` <= ``second_condition`` in sort order; a condition paired with itself is
    equivalent to that condition alone. Pairs are generated within each patient's row, from recorded conditions only,
    so the fan-out is bounded by the number of condition columns.
    """

    def __init__(self, cohort: DataFrame, design: RateDesign) -> None:
        super().__init__(cohort, design)
        self.conditions.sort()

    def _records(self, intervals: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        n = len(self.conditions)
        dates = F.array(
            *(
                as_date(intervals, name, self.design.follow_up.date_format)
                for name in self.conditions
            )
        )
        return (
            intervals.select(
                *map(column, keep_columns),
                F.when(F.expr(self._meets_study()), dates).alias("_dates"),
            )
            .selectExpr(
                "*",
                "posexplode(concat(array(NULL), coalesce(_dates, array()))) AS (_number, _first_date)",
            )
            .filter(f"_number = {_BASELINE} OR _first_date IS NOT NULL")
            .selectExpr(
                "*",
                f"""posexplode(IF(_number = {_BASELINE}, array(NULL), slice(_dates, _number, {n})))
                    AS (_distance, _second_date)""",
            )
            .filter(f"_number = {_BASELINE} OR _second_date IS NOT NULL")
            .selectExpr(
                *map(quote_identifier, keep_columns),
                f"_number * {n} + _distance AS _condition",
                "greatest(_first_date, _second_date) AS _recorded",
            )
        )

    def _condition_numbers(self) -> str:
        """Return SQL for all pair IDs, each the first condition's number times n plus the offset to the second."""
        n = len(self.conditions)
        pair_ids_sql = f"sequence(first * {n}, first * {n} + {n} - first)"
        return f"flatten(transform({super()._condition_numbers()}, first -> {pair_ids_sql}))"

    def _condition_names(self) -> dict[str, Column]:
        n = len(self.conditions)
        first_index = f"int(_condition DIV {n}) - 1"
        return {
            "first_condition": get_name_by_index(self.conditions, first_index),
            "second_condition": get_name_by_index(
                self.conditions, f"{first_index} + _condition % {n}"
            ),
        }


def count_cases(
    cohort: DataFrame,
    design: RateDesign,
    strata: Strata = WHOLE_COHORT,
    weight: str | None = None,
) -> DataFrame:
    """Return counts for every condition, period and stratum present in the cohort, including zero counts."""
    counter = CaseCounter(cohort, design)
    return counter.finish(counter.tally(cohort, strata.columns, weight), strata)


def count_pairs(
    cohort: DataFrame, design: RateDesign, strata: Strata = WHOLE_COHORT
) -> DataFrame:
    """Return the same counts as ``count_cases`` for every pair of conditions."""
    counter = PairCounter(cohort, design)
    return counter.finish(counter.tally(cohort, strata.columns), strata)


def filter_by_follow_up_overlap(
    cohort: DataFrame, calendar: Calendar, follow_up: FollowUp = FollowUp()
) -> DataFrame:
    """Keep rows whose follow-up overlaps the calendar. Only these contribute to whole-cohort prevalence."""
    entry_date, exit_date = (
        as_date(cohort, name, follow_up.date_format) for name in follow_up.columns
    )
    return cohort.filter(
        (entry_date <= calendar.bounds[-1]) & (exit_date >= calendar.start)
    )


def sum_partial_counts(*counts: DataFrame) -> DataFrame:
    """Union the counts from several subsets of a cohort and sum the additive columns, grouping by all others."""
    keys = [
        quote_identifier(name)
        for name in counts[0].columns
        if name not in ADDITIVE_COLUMNS
    ]
    sum_exprs = parse_expressions(
        *(f"sum({name}) AS {name}" for name in ADDITIVE_COLUMNS)
    )
    return reduce(DataFrame.unionByName, counts).groupBy(*keys).agg(*sum_exprs)


def stratum_keys(strata: Strata) -> list[Column]:
    """Return a generator column that emits a cell's grouping keys for each rollup, or [] for the whole cohort."""

    def build_key(source: str | tuple[str, ...]) -> Column:
        if isinstance(source, str):
            return F.lit(source)
        return column(*source) if strata.as_given else stratum_label(*source)

    rollups = [
        F.struct(*(build_key(rollup[name]).alias(name) for name in strata.keys))
        for rollup in strata.rollups
    ]
    return [F.inline(F.array(*rollups))] if strata.keys else []
