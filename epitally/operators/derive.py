"""Row-level cleaning and derived columns. All transformations are shuffle-free and support streaming DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import (
    get_name_by_index,
    quote_identifier,
    require_columns,
    replace_columns,
)
from epitally.functions.parsing import ISO_DATE, as_date, as_integer, blank_as_null
from epitally.operators.conditions import as_condition

Merges = Mapping[str, Sequence[str]]
Recodes = Mapping[str, Mapping[str, Sequence[str]]]


@dataclass(frozen=True)
class QuintileRule:
    """Rule for mapping deprivation deciles 1 to 10 to quintiles, with two deciles per label."""

    source: str = "imd_decile"
    output: str = "imd_quintile"
    labels: Sequence[str] = (
        "Q1 (most deprived)",
        "Q2",
        "Q3",
        "Q4",
        "Q5 (least deprived)",
    )

    def __post_init__(self) -> None:
        if len(self.labels) != 5:
            raise ValueError(
                f"quintiles need exactly five labels, not {len(self.labels)}"
            )


@dataclass(frozen=True)
class AgeGroupRule:
    """Rule for binning ages as below the threshold, or at or above it. Default labels are based on the threshold."""

    source: str = "age"
    output: str = "age_binary"
    threshold: int = 18
    labels: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.labels is not None and len(self.labels) != 2:
            raise ValueError(
                f"an age split needs exactly two labels, not {len(self.labels)}"
            )


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return replace_columns(
        df,
        {name: blank_as_null(name) for name, dtype in df.dtypes if dtype == "string"},
    )


def with_quintile(cohort: DataFrame, rule: QuintileRule = QuintileRule()) -> DataFrame:
    """Add the deprivation quintile, which is null unless the source is an integer from 1 to 10."""
    require_columns(cohort, [rule.source], "the cohort")
    label_index = (
        "CASE WHEN _decile >= 1 AND _decile <= 10 THEN int((_decile - 1) DIV 2) END"
    )
    return (
        cohort.withColumn("_decile", as_integer(cohort, rule.source))
        .withColumn(rule.output, get_name_by_index(rule.labels, label_index))
        .drop("_decile")
    )


def with_age_group(cohort: DataFrame, rule: AgeGroupRule = AgeGroupRule()) -> DataFrame:
    """Add the age group, which is null unless the source is an integer."""
    require_columns(cohort, [rule.source], "the cohort")
    labels = rule.labels or (f"Under {rule.threshold}", f"{rule.threshold} and over")
    return (
        cohort.withColumn("_years", as_integer(cohort, rule.source))
        .withColumn(
            rule.output, get_name_by_index(labels, f"int(_years >= {rule.threshold:d})")
        )
        .drop("_years")
    )


def recode(cohort: DataFrame, recodes: Recodes) -> DataFrame:
    """Combine category levels, given for each column as ``{new label: old levels}``.

    Rules apply in order, so a later rule can remap a label produced by an earlier one. Other values are unchanged.
    """
    require_columns(cohort, recodes, "the cohort")
    for name, rules in recodes.items():
        string_value = F.expr(f"CAST({quote_identifier(name)} AS STRING)")
        label_map = F.create_map(
            *(
                F.lit(value)
                for pair in _resolve_recodes(rules).items()
                for value in pair
            )
        )
        cohort = cohort.withColumn(
            name, F.coalesce(F.try_element_at(label_map, string_value), string_value)
        )
    return cohort


def merge_earliest_dates(
    cohort: DataFrame,
    merges: Merges,
    date_format: str = ISO_DATE,
    drop_inputs: bool = False,
) -> DataFrame:
    """Add composite conditions, given as ``{new column: input columns}``, using the earliest valid input date.

    Merges apply in order, so one can use the output of another. Single-column merges are skipped. ``drop_inputs`` drops
    the input columns, except those that are themselves composites.
    """
    for output, inputs in _multi_input_merges(merges).items():
        require_columns(cohort, inputs, "the cohort")
        earliest = F.least(*(as_date(cohort, name, date_format) for name in inputs))
        cohort = cohort.withColumn(output, as_condition(earliest, output))
    return (
        cohort.drop(*get_merge_inputs(merges, composites=False))
        if drop_inputs
        else cohort
    )


def get_merge_inputs(merges: Merges, composites: bool = True) -> list[str]:
    """Return the distinct input columns of the merges, excluding merge outputs if ``composites`` is false."""
    effective_merges = _multi_input_merges(merges)
    inputs = dict.fromkeys(
        name for names in effective_merges.values() for name in names
    )
    return [name for name in inputs if composites or name not in effective_merges]


def _multi_input_merges(merges: Merges) -> Merges:
    return {output: inputs for output, inputs in merges.items() if len(inputs) > 1}


def _resolve_recodes(rules: Mapping[str, Sequence[str]]) -> dict[str, str]:
    """Map each listed level to its final label after applying all rules in order."""
    resolved: dict[str, str] = {}
    for label, levels in rules.items():
        resolved = {
            level: label if current in levels else current
            for level, current in resolved.items()
        }
        resolved = dict.fromkeys(levels, label) | resolved
    return resolved
