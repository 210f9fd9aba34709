"""Rate study design: calendars, strata and rate scale."""

from calendar import monthrange
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from epitally.functions.labels import OVERALL, SEPARATOR
from epitally.functions.parsing import ISO_DATE

INCIDENCE = "incidence"
PREVALENCE = "prevalence"

Grouping = str | Sequence[str]


@dataclass(frozen=True)
class Step:
    """The interval between consecutive period boundaries in a calendar."""

    years: int = 0
    months: int = 0
    days: int = 0

    def __post_init__(self) -> None:
        parts = (self.years, self.months, self.days)
        if min(parts) < 0 or max(parts) == 0:
            raise ValueError("a calendar step must move forward")

    def after(self, start_date: date) -> date:
        """Return the date one step later. Years and months are added first, clamping to the end of the month."""
        year, month = divmod(
            (start_date.year + self.years) * 12 + start_date.month - 1 + self.months, 12
        )
        last_day = monthrange(year, month + 1)[1]
        return date(year, month + 1, min(start_date.day, last_day)) + timedelta(
            days=self.days
        )


@dataclass(frozen=True)
class Calendar:
    """A study's inclusive date range and the step that splits it into periods."""

    start: date
    end: date
    step: Step = Step(years=1)

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the study ends on {self.end}, before it starts on {self.start}"
            )

    @property
    def bounds(self) -> list[date]:
        """The period boundaries. Prevalence is measured at each one, and incidence between consecutive ones.

        The end date is inclusive, so the day after it can still be a boundary. Each boundary is computed from the
        previous one: once a short month clamps the 31st to the 28th, later boundaries stay on the 28th.
        """
        bounds = [self.start]
        while (next_bound := self.step.after(bounds[-1])) <= self.end + timedelta(
            days=1
        ):
            bounds.append(next_bound)
        return bounds


@dataclass(frozen=True)
class RateScale:
    """Rates are reported per ``per`` persons or person-periods, with ``1 - alpha`` confidence limits."""

    per: float = 100_000
    alpha: float = 0.05

    def __post_init__(self) -> None:
        if self.per <= 0 or not 0 < self.alpha < 1:
            raise ValueError("per must be positive and alpha must lie between 0 and 1")


@dataclass(frozen=True)
class FollowUp:
    """A cohort's follow-up start and end columns and its date format, e.g. 'd/M/yyyy' or '%d/%m/%Y'.

    Unparseable dates are treated as missing. With ``strict``, one in either column fails the rates stage.
    """

    index_column: str = "index_date"
    end_column: str = "end_date"
    date_format: str = ISO_DATE
    strict: bool = False

    @property
    def columns(self) -> list[str]:
        """The two follow-up columns."""
        return [self.index_column, self.end_column]


@dataclass(frozen=True)
class RateDesign:
    """The metrics to compute, each on its own calendar, and the condition columns to compute them for.

    ``conditions`` defaults to all condition columns in the cohort.
    """

    incidence: Calendar | None = None
    prevalence: Calendar | None = None
    conditions: Sequence[str] | None = None
    follow_up: FollowUp = FollowUp()
    scale: RateScale = RateScale()

    def __post_init__(self) -> None:
        if self.incidence is None and self.prevalence is None:
            raise ValueError(
                "a design needs an incidence calendar, a prevalence calendar or both"
            )
        if self.incidence is not None and len(self.incidence.bounds) < 2:
            raise ValueError("the incidence calendar is shorter than one step")

    @property
    def dates(self) -> list[date]:
        """The sorted, distinct ``period_date`` values across both metrics."""
        period_starts = self.incidence.bounds[:-1] if self.incidence else []
        return sorted(
            {*period_starts, *(self.prevalence.bounds if self.prevalence else [])}
        )


@dataclass(frozen=True)
class Strata:
    """The stratifications of a cohort to report results for.

    Each rollup defines one stratification. It maps each output key column to a string literal or to the cohort columns
    whose values are concatenated into its label. Null and empty values are labelled 'null' unless ``as_given`` is set.
    """

    rollups: tuple[Mapping[str, str | tuple[str, ...]], ...] = ({},)
    as_given: bool = False

    @classmethod
    def of_columns(cls, *names: str, as_given: bool = False) -> "Strata":
        """Create a single stratification by the given columns, preserving their names in the output."""
        return cls(({name: (name,) for name in names},), as_given)

    @classmethod
    def of_groupings(cls, groupings: Iterable[Grouping]) -> "Strata":
        """Create strata for 'Overall' and each single or combined grouping, keyed by ``group_name`` and ``subgroup``."""
        grouping_sets = dict.fromkeys([(), *map(get_grouping_columns, groupings)])
        return cls(
            tuple(
                {"group_name": group_name(names), "subgroup": names}
                for names in grouping_sets
            )
        )

    @property
    def keys(self) -> list[str]:
        """The output key columns that identify a stratum."""
        return list(self.rollups[0])

    @property
    def columns(self) -> list[str]:
        """The cohort columns used for stratification, deduplicated case-insensitively."""
        sources = (
            source
            for rollup in self.rollups
            for source in rollup.values()
            if not isinstance(source, str)
        )
        return list(
            {name.lower(): name for source in sources for name in source}.values()
        )


WHOLE_COHORT = Strata()


def get_grouping_columns(grouping: Grouping) -> tuple[str, ...]:
    """Normalise a grouping, configured as one column name or several, to a tuple of column names."""
    return (grouping,) if isinstance(grouping, str) else tuple(grouping)


def group_name(grouping: Grouping) -> str:
    """Return the label used for a grouping in rate tables."""
    return SEPARATOR.join(get_grouping_columns(grouping)) or OVERALL
