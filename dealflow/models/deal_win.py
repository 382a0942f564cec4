"""Predict deal win probability from pricing and account features only.

Stage, close date, expansion signal and the seller's own probability are excluded to avoid target leakage.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.domain import NURTURE_SCORE, PRICE_BANDS
from dealflow.functions.columns import translate
from dealflow.functions.dates import DateOrDatetime, date_literal
from dealflow.functions.deals import has_close_date, is_decided, is_won
from dealflow.models.features import TRAINING_CUTOFF, company_features, fit_and_save
from dealflow.operators.star import deals_with_accounts
from dealflow.sources.scratch import create_temp_folder
from dealflow.sources.tables import read_warehouse


def train_win_model(
    accounts: DataFrame, deals: DataFrame, path: str
) -> PipelineModel | None:
    """Fit a logistic regression on decided deals and save it for loading with ``PipelineModel.load``."""
    features = _features()
    decided_deals = _join_account_features(
        accounts, deals.where(is_decided())
    ).withColumns(features)
    examples = decided_deals.groupBy(
        *features, is_won().cast("double").alias("label")
    ).agg(F.count("*").alias("weight"))
    return fit_and_save(
        examples,
        LogisticRegression(family="binomial", tol=1e-5),
        shrinkage=20,
        path=path,
    )


def score_deals(
    model: PipelineModel | None, accounts: DataFrame, deals: DataFrame
) -> DataFrame:
    """Return deals that have an account, adding ``predicted_probability`` (null if ``model`` is ``None``)."""
    df = _join_account_features(accounts, deals)
    probability = F.lit(None).cast("double")
    if model is not None:
        df = model.transform(df.withColumns(_features()))
        probability = vector_to_array(F.col("probability"))[1]
    return df.select(*deals.columns, probability.alias("predicted_probability"))


def predict_deal_win(
    accounts: DataFrame,
    deals: DataFrame,
    path: str,
    cutoff: DateOrDatetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on the deals decided before ``cutoff``, and score the rest as ``test`` or ``open`` deals."""
    is_training = (
        is_decided() & has_close_date() & (F.col("close_date") < date_literal(cutoff))
    )
    model = train_win_model(accounts, deals.where(is_training), path)
    return score_deals(model, accounts, deals.where(~is_training)).select(
        "deal_id",
        F.when(is_decided(), "test").otherwise("open").alias("deal_set"),
        F.when(is_decided(), is_won()).alias("won"),
        "predicted_probability",
    )


def _join_account_features(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    return deals_with_accounts(
        accounts, deals, "industry", "employee_count", "icp_score"
    )


def _features() -> dict[str, Column]:
    """Return the feature expressions. Price and score are binned so many deals aggregate into one example."""
    price = F.col("arr_value")

    def bin_price(low: int, high: int) -> Column:
        """Bin the price from -4 to 4 on a log scale within its tier's price band; null if out of range."""
        position = F.log(price / math.sqrt(low * high)) / math.log(high / low)
        return F.when(price.between(low, high), F.rint(8 * position))

    return {
        **company_features(),
        "tier": F.col("contract_tier"),
        "price_step": translate(
            "contract_tier",
            {tier: bin_price(*band) for tier, band in PRICE_BANDS.items()},
        ),
        "fit_step": F.rint((F.col("icp_score") - NURTURE_SCORE) / 5),
    }


def query_predict_deal_win(spark: SparkSession, folder: str) -> DataFrame:
    """Train on historical deals and predict win probabilities for recently closed and all open deals."""
    return predict_deal_win(
        *read_warehouse(spark, folder), f"{create_temp_folder(spark)}/model"
    )
