"""A lightweight local surrogate for the hosted scoring model, trained on its historical scores."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.brackets import lead_route
from dealflow.functions.columns import clamp
from dealflow.functions.dates import DateOrDatetime, timestamp_literal
from dealflow.models.features import TRAINING_CUTOFF, company_features, fit_and_save
from dealflow.sources.scratch import create_temp_folder
from dealflow.sources.tables import read_table


def train_score_model(accounts: DataFrame, path: str) -> PipelineModel | None:
    """Fit a ridge regression to predict ``icp_score`` and save it for loading with ``PipelineModel.load``."""
    features = company_features()
    grouped = accounts.withColumns(features).groupBy(*features)
    examples = grouped.agg(
        F.avg("icp_score").cast("double").alias("label"), F.count("*").alias("weight")
    )
    return fit_and_save(
        examples, LinearRegression(solver="l-bfgs", tol=1e-5), shrinkage=50, path=path
    )


def score_companies(model: PipelineModel | None, companies: DataFrame) -> DataFrame:
    """Add a score and a route predicted from ``industry`` and ``employee_count`` (null if ``model`` is ``None``)."""
    df, score = companies, F.lit(None).cast("double")
    if model is not None:
        df = model.transform(df.withColumns(company_features()))
        score = clamp("prediction", 0, 100)
    scored = df.select(*companies.columns, score.alias("predicted_score"))
    return scored.withColumn("predicted_routing", lead_route("predicted_score"))


def predict_icp_score(
    accounts: DataFrame, path: str, cutoff: DateOrDatetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on the accounts created before ``cutoff``, and return predicted and actual scores for the rest."""
    is_training = F.col("created_at") < timestamp_literal(cutoff)
    scored = score_companies(
        train_score_model(accounts.where(is_training), path),
        accounts.where(~is_training),
    )
    return scored.select("lead_id", "icp_score", "predicted_score", "predicted_routing")


def query_predict_icp_score(spark: SparkSession, folder: str) -> DataFrame:
    """Predict lead scores from industry and headcount for a holdout set of the newest accounts."""
    return predict_icp_score(
        read_table(spark, folder, "accounts"), f"{create_temp_folder(spark)}/model"
    )
