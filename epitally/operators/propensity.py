"""Propensity scores: each patient's probability of exposure, estimated from baseline covariates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import column, quote_identifier, require_columns
from epitally.sources.folders import new_scratch_path
from epitally.sources.tables import materialise

_MIN_PROPENSITY = 1e-9


@dataclass(frozen=True)
class Covariates:
    """Covariates and hyperparameters for a propensity model.

    ``banded`` maps each numeric covariate to its bin width; binning assumes no functional form and is robust to
    outliers. Feature hashing supports any cardinality: each level is hashed to two of the model's ``coefficients``, and
    two levels rarely collide on both. ``penalty`` is the L2 regularisation strength, which keeps coefficients finite
    under perfect separation.
    """

    categorical: Sequence[str]
    banded: Mapping[str, float] = field(default_factory=dict)
    coefficients: int = 1 << 16
    penalty: float = 1e-4


def fit_propensity(
    patients: DataFrame, exposure_col: str, covariates: Covariates
) -> PipelineModel:
    """Fit a logistic regression for a boolean exposure column. The model can score any DataFrame with the covariates.

    Patients with identical covariate levels are aggregated into one weighted row, so the cohort is scanned once and the
    solver iterates over a table whose size is bounded by the number of level combinations.
    """
    require_columns(
        patients,
        [exposure_col, *covariates.categorical, *covariates.banded],
        "the cohort",
    )
    value_exprs = [
        f"string({quote_identifier(name)})" for name in covariates.categorical
    ]
    for name, width in covariates.banded.items():
        value_exprs.append(
            f"floor(nanvl(try_cast({quote_identifier(name)} AS DOUBLE), NULL) / {float(width)!r}D)"
        )
    levels = ", ".join(
        f"concat_ws('=', '{i}{salt}', {expr})"
        for i, expr in enumerate(value_exprs)
        for salt in "ab"
    )
    tokeniser = SQLTransformer(
        statement=f"SELECT *, array({levels}) AS _levels FROM __THIS__"
    )
    hasher = HashingTF(
        inputCol="_levels", outputCol="_features", numFeatures=covariates.coefficients
    )

    training_data = materialise(
        tokeniser.transform(patients)
        .groupBy("_levels", column(exposure_col).cast("double").alias("_exposed"))
        .agg(F.expr("double(count(*)) AS _patients"))
    )
    estimator = LogisticRegression(
        featuresCol="_features",
        labelCol="_exposed",
        weightCol="_patients",
        probabilityCol="_chances",
        rawPredictionCol="_margins",
        predictionCol="_prediction",
        regParam=covariates.penalty,
        standardization=False,
        family="binomial",
    )
    # Save and reload to drop the training summary: it references the session, which is not always serialisable.
    model_path = new_scratch_path(patients.sparkSession)
    estimator.fit(hasher.transform(training_data)).save(model_path)
    return PipelineModel([tokeniser, hasher, LogisticRegressionModel.load(model_path)])


def score_propensity(model: PipelineModel, patients: DataFrame) -> DataFrame:
    """Add ``propensity``, clipped to lie strictly between 0 and 1 so that inverse probability weights stay finite."""
    probability = vector_to_array(F.col("_chances"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROPENSITY)), F.lit(1 - _MIN_PROPENSITY)
    )
    return model.transform(patients).select(
        *map(column, patients.columns), clipped.alias("propensity")
    )
