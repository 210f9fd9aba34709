"""Direct age-sex standardisation.

A subgroup's strata have cases O, denominators n and standard weights w. Summing over the strata in the subgroup,

    rate = sum(w * O / n) / sum(w)        variance = sum(w^2 * O / n^2) / sum(w)^2

Confidence limits are scaled from those of the total count, following Dobson, Kuulasmaa, Eberle and Scherer (1991).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.design import (
    Grouping,
    RateDesign,
    RateScale,
    Strata,
    group_name,
    get_grouping_columns,
)
from epitally.functions.columns import (
    parse_expressions,
    get_name_by_index,
    require_columns,
)
from epitally.functions.labels import OVERALL, SEPARATOR
from epitally.functions.statistics import poisson_lower, poisson_upper
from epitally.operators.counting import count_cases
from epitally.operators.rates import CI_COLUMNS, RATE_KEY, with_denominator

STANDARDISED_MEASURE_COLUMNS = ("rate", "dsr_var", *CI_COLUMNS)


@dataclass(frozen=True)
class AgeBands:
    """Age bands with inclusive lower and exclusive upper edges, labelled to match the cohort's age categories."""

    edges: Sequence[int] = (0, 16, 30, 40, 50, 60, 70, 80, 115)
    labels: Sequence[str] = (
        "0-16",
        "17-30",
        "31-40",
        "41-50",
        "51-60",
        "61-70",
        "71-80",
        "81+",
    )

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or any(
            low >= high for low, high in pairwise(self.edges)
        ):
            raise ValueError(
                "age bands need rising edges, and one label fewer than edges"
            )


@dataclass(frozen=True)
class Standardisation:
    """Configuration of the subgroups to standardise.

    ``breakdowns`` maps each output ``group_name`` to its grouping columns, excluding age and sex. An 'Overall' entry
    with no columns is required, because it is the reference for every comparison.
    """

    breakdowns: Mapping[str, Grouping] = field(default_factory=lambda: {OVERALL: ()})
    age_column: str = "age_category"
    sex_column: str = "sex"
    bands: AgeBands = AgeBands()
    # The standard population has no weights for this sex, and does not cover this region.
    excluded_sexes: Sequence[str] = ("I",)
    excluded_subgroups: Sequence[str] = ("Ireland",)

    def __post_init__(self) -> None:
        if OVERALL not in self.breakdowns or self.breakdowns[OVERALL]:
            raise ValueError(
                f"the breakdowns must include one labelled {OVERALL!r}, by age and sex alone"
            )

    @property
    def groupings(self) -> dict[str, tuple[str, ...]]:
        """The crude grouping columns for each breakdown, including age and sex."""
        return {
            label: (self.age_column, self.sex_column, *get_grouping_columns(grouping))
            for label, grouping in self.breakdowns.items()
        }

    @property
    def strata(self) -> Strata:
        """The strata to pass to ``count_cases`` so that its output has the keys that ``standardise`` expects."""
        return Strata(
            tuple(
                {
                    "group_name": label,
                    "subgroup": get_grouping_columns(grouping) or OVERALL,
                    "age_category": (self.age_column,),
                    "sex": (self.sex_column,),
                }
                for label, grouping in self.breakdowns.items()
            )
        )


def band_population(census: DataFrame, bands: AgeBands = AgeBands()) -> DataFrame:
    """Aggregate a census by single year of age to a ``weight`` per ``age_category`` and ``sex``, excluding totals."""
    require_columns(census, ["age", "sex", "headcount"], "the standard population")
    when_clauses = " ".join(
        f"WHEN years >= {low} AND years < {high} THEN {i}"
        for i, (low, high) in enumerate(pairwise(bands.edges))
    )
    return (
        census.selectExpr(
            r"CASE WHEN string(age) = '90+' THEN 90 WHEN age RLIKE r'^[0-9]+\z' THEN try_cast(age AS INT) END AS years",
            "CASE sex WHEN 'Female' THEN 'F' WHEN 'Male' THEN 'M' END AS sex",
            "bigint(headcount) AS headcount",
        )
        .withColumn(
            "age_category", get_name_by_index(bands.labels, f"CASE {when_clauses} END")
        )
        .filter("age_category IS NOT NULL AND sex IS NOT NULL")
        .groupBy("age_category", "sex")
        .agg(F.expr("sum(headcount) AS weight"))
    )


def standardise(
    strata: DataFrame,
    census: DataFrame,
    method: Standardisation = Standardisation(),
    scale: RateScale = RateScale(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute standardised rates from rows with the rate key, ``age_category``, ``sex``, numerator and denominator.

    A subgroup is dropped if any of its strata has no weight or a zero denominator. ``scope`` lists additional key
    columns, such as a study id. ``n_cases``, used for disclosure control, counts the cases in the included strata; for
    'Overall' it also counts those of the excluded sexes.
    """
    keys = [*scope, *RATE_KEY]
    # Safe to broadcast: there are at most two weights per age band.
    weights = F.broadcast(band_population(census, method.bands))
    weighted_sums = (
        strata.filter(~F.expr("subgroup").isin(*method.excluded_subgroups))
        .join(weights, ["age_category", "sex"], "left")
        .withColumns(
            {
                "_used": ~F.expr("coalesce(sex, '')").isin(*method.excluded_sexes),
                "_per_case": F.expr("weight / nullif(denominator, 0)"),
            }
        )
        .groupBy(*keys)
        .agg(
            *parse_expressions(
                "bool_and(_per_case IS NOT NULL) FILTER (WHERE _used) AS _defined",
                "double(sum(weight) FILTER (WHERE _used)) AS _weight",
                "sum(_per_case * numerator) FILTER (WHERE _used) AS _expected",
                "sum(_per_case * _per_case * numerator) FILTER (WHERE _used) AS _variance",
                "sum(numerator) FILTER (WHERE _used) AS _cases",
                "sum(numerator) AS _all_cases",
            )
        )
    )
    rates = weighted_sums.filter("_defined AND _weight <> 0").selectExpr(
        "*",
        f"{float(scale.per)!r}D * _expected / _weight AS rate",
        f"{float(scale.per) ** 2!r}D * _variance / (_weight * _weight) AS dsr_var",
    )
    return rates.withColumns(
        {
            "_lower": poisson_lower("_cases", scale.alpha),
            "_upper": poisson_upper("_cases", scale.alpha),
        }
    ).selectExpr(
        *keys,
        "rate",
        "dsr_var",
        "rate + sqrt(dsr_var / nullif(_cases, 0)) * (_lower - _cases) AS lower_ci",
        "rate + sqrt(dsr_var / nullif(_cases, 0)) * (_upper - _cases) AS upper_ci",
        f"IF(group_name = '{OVERALL}', _all_cases, _cases) AS n_cases",
    )


def standardise_cohort(
    cohort: DataFrame, census: DataFrame, design: RateDesign, method: Standardisation
) -> DataFrame:
    """Compute standardised rates for all metrics and breakdowns in a single scan of the cohort."""
    return standardise(
        with_denominator(count_cases(cohort, design, method.strata)),
        census,
        method,
        design.scale,
    )


def parse_crude_strata(crude: DataFrame, method: Standardisation) -> DataFrame:
    """Parse the concatenated labels of a crude rate table into the input for ``standardise``.

    Labels are split on the first two separators only, so any commas in the remainder are preserved.
    """
    group_names = [
        group_name(grouping).lower() for grouping in method.groupings.values()
    ]
    position = F.array_position(F.lit(group_names), F.expr("lower(group_name)")).cast(
        "int"
    )

    # Use substrings, because split() would compile a regex for every row.
    def strip_prefix(prefix: str, label: str) -> str:
        return f"IF({label} != {prefix}, substring({label}, length({prefix}) + {len(SEPARATOR) + 1}), NULL)"

    age, age_and_sex = (
        f"substring_index(subgroup, '{SEPARATOR}', {n_parts})" for n_parts in (1, 2)
    )
    return (
        crude.withColumn(
            "group_name", F.get(F.lit(list(method.groupings)), position - 1)
        )
        .filter("group_name IS NOT NULL")
        .withColumns(
            {
                "age_category": F.expr(age),
                "sex": F.expr(strip_prefix(age, age_and_sex)),
                "subgroup": F.expr(
                    f"IF(group_name = '{OVERALL}', '{OVERALL}', {strip_prefix(age_and_sex, 'subgroup')})"
                ),
            }
        )
    )


def with_case_counts(
    standardised: DataFrame, crude: DataFrame, method: Standardisation
) -> DataFrame:
    """Add ``n_cases`` to stored standardised rates, recomputed from their source crude rate table."""
    subgroups = parse_crude_strata(crude, method).filter(
        F.expr(f"group_name <> '{OVERALL}'")
        & ~F.expr("sex").isin(*method.excluded_sexes)
    )
    overall = crude.filter(f"group_name = '{OVERALL}'").withColumn(
        "subgroup", F.lit(OVERALL)
    )
    grouped = subgroups.unionByName(overall, allowMissingColumns=True).groupBy(
        *RATE_KEY
    )
    return standardised.join(
        grouped.agg(F.expr("sum(numerator) AS n_cases")), list(RATE_KEY), "left"
    )
