"""Fit many Poisson regression models of incidence in parallel.

Spark aggregates the cohort to cases and days at risk per cell, which are the model's sufficient statistics. Each model
then has a few dozen rows regardless of cohort size, and is fitted on an executor with ``applyInPandas``.

Every result has a ``status``: 'fitted', 'too sparse' if the model is not estimable from the data, or 'not converged'.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.design import RateScale
from epitally.functions import poisson_fit
from epitally.functions.columns import column, quote_identifier

FITTED = "fitted"
TOO_SPARSE = "too sparse"
NOT_CONVERGED = "not converged"

_DAYS_PER_YEAR = 365

# Pickle the solver module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(poisson_fit)


def fit_trends(
    counts: DataFrame,
    group_by: Sequence[str],
    base_year: int,
    scale: RateScale = RateScale(),
) -> DataFrame:
    """Fit a log-linear trend to each series of yearly incidence counts, using only years with time at risk.

    Returns ``n_cases``, ``annual_ratio`` with its ``se_log_ratio``, and the fitted ``base_rate`` for the base year. A
    trend requires cases in at least two years.
    """
    annual_scale = scale.per * _DAYS_PER_YEAR

    def fit_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[pdf.exposure > 0].sort_values("_year")
        cases = pdf.numerator.to_numpy()
        status, estimates = TOO_SPARSE, (None, None, None)
        if np.count_nonzero(cases) >= 2:
            years = pdf[["_year"]].to_numpy(float)
            model = poisson_fit.fit_poisson(
                cases, pdf.exposure.to_numpy(), np.zeros(len(pdf)), years
            )
            status = FITTED if model else NOT_CONVERGED
            if model:
                estimates = (
                    np.exp(model.slopes[0]),
                    annual_scale * model.baselines[0],
                    np.sqrt(model.covariance[0, 0]),
                )
        return pd.DataFrame([(*key, cases.sum(), *estimates, status)])

    keys = [quote_identifier(name) for name in group_by]
    yearly_counts = counts.selectExpr(
        *keys, f"year(period_date) - {base_year:d} AS _year", "numerator", "exposure"
    )
    result_ddl = "n_cases bigint, annual_ratio double, base_rate double, se_log_ratio double, status string"
    return yearly_counts.groupBy(*keys).applyInPandas(
        fit_group, _result_schema(yearly_counts, group_by, result_ddl)
    )


def fit_rate_ratios(
    counts: DataFrame,
    group_by: Sequence[str],
    factor: str,
    levels: Sequence[str],
    adjust_for: Sequence[str],
) -> DataFrame:
    """Estimate each factor level's ``rate_ratio`` against the last level, with a baseline rate per adjustment stratum.

    Counts are summed across periods. Unlisted levels and cells with no time at risk are excluded. Each model returns
    one row per level, including that level's ``n_cases``.
    """
    levels = list(levels)

    def fit_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[(pdf.exposure > 0) & (pdf["_level"] >= 0)].sort_values(
            ["_stratum", "_level"]
        )
        cases, strata, level_codes = (
            pdf[name].to_numpy() for name in ("numerator", "_stratum", "_level")
        )
        status, ratios = TOO_SPARSE, [None] * len(levels)
        if poisson_fit.are_rate_ratios_estimable(
            cases, strata, level_codes, len(levels)
        ):
            model = poisson_fit.fit_poisson(
                cases,
                pdf.exposure.to_numpy(),
                strata,
                np.eye(len(levels))[level_codes, :-1],
            )
            status = FITTED if model else NOT_CONVERGED
            if model:
                ratios = [*np.exp(model.slopes), 1.0]
        return pd.DataFrame(
            [
                (*key, name, cases[level_codes == i].sum(), ratios[i], status)
                for i, name in enumerate(levels)
            ]
        )

    keys = [quote_identifier(name) for name in group_by]
    cell_counts = counts.groupBy(
        *keys,
        (F.zeroifnull(F.array_position(F.lit(levels), column(factor))) - 1).alias(
            "_level"
        ),
        F.to_json(F.array(*map(column, adjust_for))).alias("_stratum"),
    ).agg(F.expr("sum(numerator) AS numerator"), F.expr("sum(exposure) AS exposure"))
    result_ddl = f"{quote_identifier(factor)} string, n_cases bigint, rate_ratio double, status string"
    return cell_counts.groupBy(*keys).applyInPandas(
        fit_group, _result_schema(cell_counts, group_by, result_ddl)
    )


def _result_schema(df: DataFrame, keys: Sequence[str], result_ddl: str) -> StructType:
    return StructType(
        [*(df.schema[name] for name in keys), *StructType.fromDDL(result_ddl)]
    )
