"""Feature engineering and training helpers shared by the models."""

from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.brackets import company_size_bracket
from dealflow.functions.names import normalize_name
from dealflow.sources.scratch import materialize

# Default end of the training period. Later data is held out for testing.
TRAINING_CUTOFF = date(2026, 4, 1)

# Feature hashing needs no vocabulary, so it bounds memory use and handles unseen free-text industries.
_NUM_HASH_FEATURES = 2**14


def company_features() -> dict[str, Column]:
    """Return categorical industry and headcount features. Size is binned as ICP fit peaks at mid-size companies."""
    size_bracket = company_size_bracket()
    size_bin = F.floor(2 * F.log1p(F.greatest("employee_count", F.lit(0))))
    return {
        "industry_key": normalize_name("industry"),
        "size_bracket": size_bracket,
        "size_step": F.concat_ws("/", size_bracket, size_bin.cast("string")),
    }


def fit_and_save(
    examples: DataFrame, estimator: Estimator, shrinkage: float, path: str
) -> PipelineModel | None:
    """Fit a linear ``estimator`` and save it to the new folder ``path``; return ``None`` if there are no examples.

    All columns of ``examples`` other than ``label`` and ``weight`` are features. Pre-aggregate rows with
    identical features into one weighted example, so the cost per iteration doesn't grow with the table.
    ``shrinkage`` is an L2 penalty on the whole dataset rather than per row: it shrinks the coefficients
    of rare categories and has less effect as the data grows.
    """
    training_data = materialize(examples)
    total_weight = training_data.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return None
    feature_cols = [
        name for name in examples.columns if name not in ("label", "weight")
    ]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    params = {
        estimator.weightCol: "weight",
        estimator.regParam: shrinkage / total_weight,
        estimator.standardization: False,
    }
    model = Pipeline(stages=[hasher, estimator.copy(params)]).fit(training_data)
    model.save(path)
    return model
