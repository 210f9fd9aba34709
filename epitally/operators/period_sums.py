"""Two strategies for aggregating follow-up by period, one for short calendars and one for long ones.

Both read *onset rows* (see ``counting``): ``_entry``, ``_exit`` and ``_onset`` as epoch days, the row's ``_weight``,
a ``_baseline`` flag, and the ``_sign`` applied to its person-time. Both work in two steps. ``add_up`` is a single
aggregation whose partial sums can be merged across strata or streaming micro-batches. ``by_period`` converts the
final sums to one row per period, with the columns ``metric``, ``period_date``, ``period_days``, ``n_rows``,
``numerator``, ``exposure`` and ``n_other``.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from epitally.design import INCIDENCE, PREVALENCE, Calendar, RateDesign
from epitally.functions.columns import parse_expressions

# PeriodColumns is cheaper up to this many periods; its per-row cost grows with the number of periods.
MOST_PERIODS_AS_COLUMNS = 8

_EPOCH = date(1970, 1, 1)


def epoch_day_bounds(calendar: Calendar | None) -> list[int]:
    """Return a calendar's bounds as days since the Unix epoch, matching ``unix_date``."""
    return [(bound - _EPOCH).days for bound in calendar.bounds] if calendar else []


class PeriodColumns:
    """Wide-format aggregator that evaluates every row against every period, with one set of sum columns per period."""

    keys: Sequence[str] = ()

    def __init__(self, design: RateDesign) -> None:
        self._spans = list(pairwise(epoch_day_bounds(design.incidence)))
        self._points = epoch_day_bounds(design.prevalence)
        self.measures = list(self._terms())

    def add_up(self, onsets: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate to one row of sums per key combination."""
        sum_exprs = (f"sum({term}) AS {name}" for name, term in self._terms().items())
        return onsets.groupBy(*keys).agg(*parse_expressions(*sum_exprs))

    def nothing(self, spark: SparkSession) -> DataFrame:
        """Return the all-zero sums for an empty cohort."""
        return spark.sql(f"SELECT {_zero_columns_sql(self.measures)}")

    def by_period(self, sums: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Unpivot the sum columns to one row per period."""
        periods = [
            f"'{INCIDENCE}', date_from_unix_date({start}), {stop - start}, _cases_{i}, _days_{i}, _rows - _at_risk_{i}"
            for i, (start, stop) in enumerate(self._spans)
        ] + [
            f"'{PREVALENCE}', date_from_unix_date({day}), 1, _affected_{i}, _followed_{i}, 0L"
            for i, day in enumerate(self._points)
        ]
        return sums.selectExpr(
            *keys,
            "_rows AS n_rows",
            f"""stack({len(periods)}, {", ".join(periods)})
                AS (metric, period_date, period_days, numerator, exposure, n_other)""",
        )

    def _terms(self) -> dict[str, str]:
        terms = {"_rows": "IF(_baseline, _weight, 0)"}
        for i, (start, stop) in enumerate(self._spans):
            in_follow_up = f"_entry < {stop} AND _exit >= {start}"
            has_prior_onset = f"(_onset < {start} OR _onset <= _entry)"
            end_day = f"least(_exit, {stop})"
            terms[f"_cases_{i}"] = (
                f"IF({in_follow_up} AND NOT {has_prior_onset} AND _onset < {stop}, _weight, 0)"
            )
            terms[f"_at_risk_{i}"] = (
                f"IF({in_follow_up} AND {has_prior_onset}, _sign, 0)"
            )
            terms[f"_days_{i}"] = f"""_sign * CASE
                WHEN {in_follow_up} AND {has_prior_onset} THEN {end_day} - greatest(_entry, {start})
                WHEN {in_follow_up} AND _onset < {end_day} THEN {end_day} - _onset
                ELSE 0 END"""
        for i, day in enumerate(self._points):
            in_follow_up = f"_entry <= {day} AND _exit >= {day}"
            terms[f"_affected_{i}"] = (
                f"IF({in_follow_up} AND NOT _baseline AND _onset <= {day}, _weight, 0)"
            )
            terms[f"_followed_{i}"] = f"IF({in_follow_up} AND _baseline, _weight, 0)"
        return terms


class PeriodSweep:
    """Sweep-line aggregator that emits delta records (marks) only where a row's interval starts and ends.

    A running sum fills the periods in between, so the per-row cost is independent of the number of periods. A mark's
    ``_cases``, ``_days`` and ``_at_risk`` apply only to its own period; ``_rows``, ``_open`` and ``_affected`` carry
    forward to all later periods. Period -1 is the time before the study.
    """

    keys: Sequence[str] = ("_incidence", "_period")
    measures: Sequence[str] = (
        "_cases",
        "_days",
        "_at_risk",
        "_rows",
        "_open",
        "_affected",
    )

    def __init__(self, design: RateDesign) -> None:
        self._spans = _Bounds(design.incidence) if design.incidence else None
        self._points = _Bounds(design.prevalence) if design.prevalence else None

    def add_up(self, onsets: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate to one row of sums per key combination, metric and marked period."""
        # A row's interval starts at the later of entry and onset. Rows with a null date contribute no interval.
        intervals = onsets.selectExpr(
            "*",
            "_onset > _entry AS _is_new",
            "CASE WHEN _onset > _entry THEN _onset WHEN _onset <= _entry THEN _entry END AS _since",
        )
        marks = []
        if spans := self._spans:
            intervals = intervals.selectExpr(
                "*",
                f"{spans.index('_since')} AS _first",
                f"{spans.index('_exit')} AS _last",
            )
            marks += self._incidence_marks(spans)
        if points := self._points:
            marks += self._prevalence_marks(points)
        return (
            intervals.selectExpr(*keys, f"inline(array({', '.join(marks)}))")
            .filter(f"_period < {self._period_count()}")
            .groupBy(*keys, *self.keys)
            .agg(
                *parse_expressions(
                    *(f"sum({name}) AS {name}" for name in self.measures)
                )
            )
        )

    def nothing(self, spark: SparkSession) -> DataFrame:
        """Return the all-zero sums for an empty cohort."""
        marks = spark.sql(
            f"SELECT explode(array(true, false)) AS _incidence, -1 AS _period, {_zero_columns_sql(self.measures)}"
        )
        return marks.filter(f"_period < {self._period_count()}")

    def by_period(self, sums: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute running sums and forward-fill missing periods. The calendar length bounds each window partition."""
        window = (
            f"OVER (PARTITION BY {', '.join([*keys, '_incidence'])} ORDER BY _period)"
        )
        filled = (
            sums.selectExpr(
                "*",
                f"sum(_rows) {window} AS n_rows",
                f"sum(_open) {window} AS _open_after",
                f"sum(_affected) {window} AS _affected_after",
                f"coalesce(lead(_period) {window}, {self._period_count()}) AS _next_mark",
            )
            .selectExpr("*", "explode(sequence(_period, _next_mark - 1)) AS _index")
            .filter("_index >= 0")
        )
        start = self._per_metric(
            *(bounds and bounds.day("_index") for bounds in (self._spans, self._points))
        )
        stop = self._per_metric(
            self._spans and self._spans.day("_index + 1"), "_start + 1"
        )
        return (
            filled.selectExpr(
                "*",
                f"{start} AS _start",
                "_open_after - IF(_index = _period, _open, 0) AS _carried",
            )
            .selectExpr("*", f"{stop} - _start AS period_days")
            .selectExpr(
                *keys,
                "n_rows",
                f"IF(_incidence, '{INCIDENCE}', '{PREVALENCE}') AS metric",
                "date_from_unix_date(_start) AS period_date",
                "period_days",
                "_affected_after + IF(_index = _period, _cases - _affected, 0) AS numerator",
                "_carried * period_days + IF(_index = _period, _days, 0) AS exposure",
                "IF(_incidence, n_rows - _carried - IF(_index = _period, _at_risk, 0), 0) AS n_other",
            )
        )

    def _incidence_marks(self, spans: "_Bounds") -> list[str]:
        """Build incidence marks. A start mark adds the days left in its period; an end mark subtracts those in its own."""
        end_day = "IF(_is_new, greatest(_exit, _onset), _exit)"
        return [
            self._mark(INCIDENCE, "IF(_baseline, -1, NULL)", _rows="_weight"),
            self._mark(
                INCIDENCE,
                "IF(_first <= _last, _first, NULL)",
                _cases="IF(_is_new, _weight, 0)",
                _days=f"_sign * ({spans.day('_first + 1')} - _since)",
                _at_risk="IF(_is_new, 0, _sign)",
                _open="_sign",
            ),
            self._mark(
                INCIDENCE,
                "IF(_first <= _last, _last, NULL)",
                _days=f"_sign * ({end_day} - {spans.day('_last + 1')})",
                _open="-_sign",
            ),
        ]

    def _prevalence_marks(self, points: "_Bounds") -> list[str]:
        """Build prevalence marks. A row is counted at every bound from ``_since`` to ``_exit``, inclusive."""
        marks = [self._mark(PREVALENCE, "IF(_baseline, -1, NULL)", _rows="_weight")]
        for day, delta in (("(_since - 1)", "_weight"), ("_exit", "-_weight")):
            period = f"IF(_since <= _exit, {points.index(day)}, NULL)"
            measures = {
                "_open": f"IF(_baseline, {delta}, 0)",
                "_affected": f"IF(_baseline, 0, {delta})",
            }
            marks.append(self._mark(PREVALENCE, period, **measures))
        return marks

    def _mark(self, metric: str, period: str, **measures: str) -> str:
        fields = ", ".join(
            f"{measures.get(name, 0)} AS {name}" for name in self.measures
        )
        return f"struct({metric == INCIDENCE} AS _incidence, {period} AS _period, {fields})"

    def _period_count(self) -> str:
        return self._per_metric(
            self._spans and self._spans.steps, self._points and self._points.steps + 1
        )

    @staticmethod
    def _per_metric(
        incidence_expr: str | int | None, prevalence_expr: str | int | None
    ) -> str:
        return (
            f"IF(_incidence, {incidence_expr or 'NULL'}, {prevalence_expr or 'NULL'})"
        )


class _Bounds:
    """Builds SQL expressions that convert between epoch days and calendar bound indices in constant time."""

    def __init__(self, calendar: Calendar) -> None:
        self._days = epoch_day_bounds(calendar)
        self._lengths = {stop - start for start, stop in pairwise(self._days)} or {1}
        self.steps = len(self._days) - 1

    def day(self, index: str) -> str:
        """Return SQL for the epoch day of the bound at ``index``."""
        if len(self._lengths) == 1:
            return f"({self._days[0]} + ({index}) * {min(self._lengths)})"
        return f"get(array({', '.join(map(str, self._days))}), {index})"

    def index(self, day: str) -> str:
        """Return SQL for the index of the last bound on or before ``day``, or -1 if there is none.

        Varying month lengths shift a bound by much less than half a step, so division finds the nearest bound.
        """
        first, last = self._days[0], self._days[-1]
        nearest = (
            f"int(({day} - {first}) * {self.steps / max(last - first, 1)!r}D + 0.5D)"
        )
        return f"""CASE WHEN {day} < {first} THEN -1
                        WHEN {day} >= {last} THEN {self.steps}
                        ELSE {nearest} - int({day} < {self.day(nearest)}) END"""


def choose_period_aggregator(design: RateDesign) -> PeriodColumns | PeriodSweep:
    """Return the cheaper aggregator for the design's calendars. Both produce the same result."""
    n_periods = len(epoch_day_bounds(design.incidence)[1:]) + len(
        epoch_day_bounds(design.prevalence)
    )
    return (
        PeriodColumns(design)
        if n_periods <= MOST_PERIODS_AS_COLUMNS
        else PeriodSweep(design)
    )


def _zero_columns_sql(measures: Sequence[str]) -> str:
    return ", ".join(f"0L AS {name}" for name in measures)
