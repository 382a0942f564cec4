"""Calibrate lead scores to win probabilities."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.deals import is_decided, is_won
from dealflow.operators.star import sum_deals
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import read_warehouse


def calibrate_icp_score(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the calibrated win rate for each score, using isotonic regression on decided deals.

    The training set stays small: it has one weighted row per score, and scores have only two decimal places.
    """
    sum_exprs = {"closed_deals": F.lit(1), "won": is_won().cast("int")}
    score_counts = materialize(
        sum_deals(accounts, deals.where(is_decided()), sum_exprs, ["icp_score"])
    )
    training_data = score_counts.withColumns(
        {
            "features": F.col("icp_score").cast("double"),
            "label": F.col("won") / F.col("closed_deals"),
        }
    )
    model = IsotonicRegression(
        weightCol="closed_deals", predictionCol="calibrated_win_rate"
    ).fit(training_data)
    return model.transform(training_data).drop("features", "label")


def query_calibrate_icp_score(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate lead scores to win probabilities using isotonic regression."""
    return calibrate_icp_score(*read_warehouse(spark, folder))
