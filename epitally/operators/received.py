"""Process crude counts received from external studies, whose strata are encoded only as concatenated labels.

Label spacing varies between studies, so labels are split into parts and compared ignoring spaces. The study id is an
additional key column, so all studies are processed independently in a single pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.design import RateScale
from epitally.functions.columns import parse_expressions, require_columns
from epitally.functions.labels import (
    MISSING_LABEL,
    OVERALL,
    SEPARATOR,
    join_label_parts,
    split_label,
)
from epitally.operators.rates import RATE_KEY
from epitally.operators.standardise import Standardisation, standardise

STUDY_KEY = ("study_id",)
RECEIVED_KEY = (*STUDY_KEY, *RATE_KEY)

_AGE_SEX = "AGE_CATEGORY, SEX"
_WITHIN_AGE_SEX = f"startswith(group_name, '{_AGE_SEX}{SEPARATOR}')"
_GROUP_WITHOUT_AGE_SEX = f"substr(group_name, {len(_AGE_SEX + SEPARATOR) + 1})"

# Sex I has no standard weight. Age and sex are the first two parts of a label, but may arrive in either order.
_NOT_SEX_I = "NOT array_contains(slice(_pieces, 1, 2), 'I')"


def deduplicate_counts(received: DataFrame) -> DataFrame:
    """Select the key, numerator and denominator columns and drop duplicate rows."""
    columns = [*RECEIVED_KEY, "numerator", "denominator"]
    require_columns(received, columns, "the table of received counts")
    return received.selectExpr(*columns).distinct()


def split_labels(counts: DataFrame, scale: RateScale = RateScale()) -> DataFrame:
    """Split each label into ``std_group`` (first two parts) and ``rest_label``, and add ``rate`` (0 if undefined)."""
    label_sql = f"""CASE WHEN group_name = '{OVERALL}' THEN ''
                     WHEN subgroup IN ('', '{MISSING_LABEL}') THEN 'NotSpecified'
                     ELSE subgroup END"""
    return (
        counts.withColumn("_label", F.expr(label_sql))
        .withColumn("_pieces", split_label("_label"))
        .filter(_NOT_SEX_I)
        .withColumns(
            {
                "std_group": join_label_parts("_pieces", take=2),
                "rest_label": join_label_parts("_pieces", skip=2),
            }
        )
        .selectExpr(
            *RECEIVED_KEY,
            "std_group",
            "rest_label",
            f"coalesce({float(scale.per)!r}D * numerator / nullif(denominator, 0), 0) AS rate",
        )
    )


def standardise_received(
    counts: DataFrame,
    census: DataFrame,
    method: Standardisation = Standardisation(),
    scale: RateScale = RateScale(),
) -> DataFrame:
    """Compute standardised rates for every breakdown that a study has stratified by age and sex."""
    strata = (
        counts.filter(f"group_name = '{_AGE_SEX}' OR {_WITHIN_AGE_SEX}")
        .withColumn("_pieces", split_label("subgroup"))
        .filter(_NOT_SEX_I)
        .withColumns(
            {
                "age_category": F.expr("get(_pieces, 0)"),
                "sex": F.expr("get(_pieces, 1)"),
            }
        )
    )
    return standardise(
        _relabel_without_age_and_sex(strata), census, method, scale, scope=STUDY_KEY
    )


def sum_out_age_and_sex(counts: DataFrame) -> DataFrame:
    """Sum the cases for each standardised rate over its strata. 'Overall' uses the total reported by the study."""
    included = counts.withColumn("_pieces", split_label("subgroup")).filter(
        f"group_name = '{OVERALL}' OR ({_WITHIN_AGE_SEX} AND size(_pieces) > 2 AND {_NOT_SEX_I})"
    )
    return (
        _relabel_without_age_and_sex(included)
        .groupBy(*RECEIVED_KEY)
        .agg(F.expr("sum(numerator) AS numerator"))
    )


def check_margins(counts: DataFrame) -> DataFrame:
    """Reconcile each subgroup's cases summed over age and sex with the total reported for that subgroup.

    Both sides are mapped to the same key and aggregated together to avoid a join. A missing side yields 'unmatched'.
    """
    is_direct = f"group_name NOT IN ('{OVERALL}', 'SEX') AND NOT startswith(group_name, 'AGE_CATEGORY')"
    is_stratified = F.expr(_WITHIN_AGE_SEX)
    return (
        counts.filter(f"{_WITHIN_AGE_SEX} OR ({is_direct})")
        .withColumn("_pieces", split_label("subgroup"))
        .withColumns(
            {
                "_summed": is_stratified,
                "group_name": F.expr(
                    f"IF({_WITHIN_AGE_SEX}, {_GROUP_WITHOUT_AGE_SEX}, group_name)"
                ),
                "subgroup": F.when(
                    is_stratified, join_label_parts("_pieces", skip=2)
                ).otherwise(join_label_parts("_pieces")),
            }
        )
        .groupBy(*RECEIVED_KEY)
        .agg(
            *parse_expressions(
                "sum(numerator) FILTER (WHERE _summed) AS summed_numerator",
                "sum(numerator) FILTER (WHERE NOT _summed) AS direct_numerator",
            )
        )
        .selectExpr(
            "*",
            """CASE WHEN summed_numerator = direct_numerator THEN 'equal'
                    WHEN summed_numerator <> direct_numerator THEN 'differs'
                    ELSE 'unmatched' END AS verdict""",
        )
    )


def pool_studies(counts: DataFrame) -> DataFrame:
    """Sum numerators and denominators across studies. Each study must have at most one row per key."""
    return counts.groupBy(*RATE_KEY).agg(
        *parse_expressions(
            "count(*) AS n_studies",
            "sum(numerator) AS numerator",
            "sum(denominator) AS denominator",
        )
    )


def _relabel_without_age_and_sex(df: DataFrame) -> DataFrame:
    """Strip age and sex from ``group_name`` and ``subgroup``, defaulting to 'Overall' if no other grouping remains."""
    has_breakdown = F.expr(_WITHIN_AGE_SEX)
    return df.withColumns(
        {
            "group_name": F.when(
                has_breakdown, F.expr(_GROUP_WITHOUT_AGE_SEX)
            ).otherwise(OVERALL),
            "subgroup": F.when(
                has_breakdown, join_label_parts("_pieces", skip=2)
            ).otherwise(OVERALL),
        }
    )
