"""Compare open deals in the warehouse snapshot with their later outcomes in the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.domain import LOST, WON
from dealflow.functions.deals import is_decided, weighted_arr
from dealflow.functions.exact import (
    MONEY_TYPE,
    WEIGHTED_MONEY_TYPE,
    coalesce_zero,
    safe_divide,
)
from dealflow.sources.change_feed import latest_versions
from dealflow.sources.tables import read_tables


def forecast_accuracy(deals: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare forecast and actual ARR per tier and stage for open deals that were later won or lost.

    ``brier_score`` is the mean squared error of the reps' win probabilities: 0 is perfect, and a constant
    prediction of 0.5 scores 0.25.
    """
    outcomes = _get_latest_updates(updates).where(is_decided("later_stage"))
    with_outcomes = deals.where(~is_decided()).join(outcomes, "deal_id", "left")
    won = F.col("later_stage") == WON
    forecast_error = F.col("win_probability") - won.cast("decimal(1,0)")
    return with_outcomes.groupBy("contract_tier", "deal_stage").agg(
        F.count("*").alias("open_deals"),
        F.count(won).alias("decided_deals"),
        F.count_if(won).alias("won"),
        coalesce_zero(
            F.sum(F.when(won.isNotNull(), weighted_arr())), WEIGHTED_MONEY_TYPE
        ).alias("forecast_arr"),
        _sum_money_if(won, F.col("later_arr")).alias("actual_arr"),
        safe_divide(F.sum(forecast_error * forecast_error), F.count(won)).alias(
            "brier_score"
        ),
    )


def build_open_arr_bridge(deals: DataFrame, updates: DataFrame) -> DataFrame:
    """Reconcile the open ARR in ``deals`` with the open ARR after applying the change feed, per tier.

    ``opening + created + reopened + repriced - won - lost = closing`` holds to the cent. Won and lost deals
    are subtracted at their opening ARR, and every deal is grouped under its latest tier.
    """
    joined = deals.join(_get_latest_updates(updates), "deal_id", "full")
    arr_before = F.col("arr_value")
    arr_after = F.coalesce("later_arr", "arr_value")
    was_open = ~is_decided()
    is_open = F.coalesce(~is_decided("later_stage"), was_open)
    return joined.groupBy(
        F.coalesce("later_tier", "contract_tier").alias("contract_tier")
    ).agg(
        _sum_money_if(was_open, arr_before).alias("opening_arr"),
        _sum_money_if(was_open.isNull() & is_open, arr_after).alias("created_arr"),
        _sum_money_if(~was_open & is_open, arr_after).alias("reopened_arr"),
        _sum_money_if(was_open & is_open, arr_after - arr_before).alias("repriced_arr"),
        _sum_money_if(was_open & (F.col("later_stage") == WON), arr_before).alias(
            "won_arr"
        ),
        _sum_money_if(was_open & (F.col("later_stage") == LOST), arr_before).alias(
            "lost_arr"
        ),
        _sum_money_if(is_open, arr_after).alias("closing_arr"),
    )


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    column_mapping = {
        "deal_stage": "later_stage",
        "contract_tier": "later_tier",
        "arr_value": "later_arr",
    }
    return latest_versions(updates, *column_mapping).withColumnsRenamed(column_mapping)


def _sum_money_if(condition: Column, amount: Column) -> Column:
    return coalesce_zero(F.sum(F.when(condition, amount)), MONEY_TYPE)


def query_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the weighted ARR forecast for open deals with the ARR they later won."""
    return forecast_accuracy(*read_tables(spark, folder, "deals", "deal_updates"))


def query_open_arr_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the change in open ARR since the snapshot into new, reopened, repriced, won and lost deals."""
    return build_open_arr_bridge(*read_tables(spark, folder, "deals", "deal_updates"))
