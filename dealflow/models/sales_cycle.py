"""Predict sales cycle length as the median of the most similar historical deals.

Close dates cluster at quarter ends, so cycle length depends non-linearly on the creation week. Per-group
medians capture this, minimise the absolute error, and can be computed in a single pass.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.domain import TIERS
from dealflow.functions.brackets import COMPANY_SIZES, company_size_bracket
from dealflow.functions.dates import (
    DateOrDatetime,
    date_literal,
    utc_date,
    utc_period_start,
)
from dealflow.functions.deals import cycle_days, has_close_date, tier_rank
from dealflow.models.features import TRAINING_CUTOFF
from dealflow.operators.star import deals_with_accounts
from dealflow.sources.tables import read_warehouse

# Grouping features and all their possible values, most predictive first. Unknown tiers map to 0.
_FEATURE_VALUES = {
    "tier": range(len(TIERS) + 1),
    "week_of_quarter": range(14),
    "size": COMPANY_SIZES,
}


def fit_median_cycles(
    accounts: DataFrame, deals: DataFrame, min_deals: int = 60
) -> DataFrame:
    """Compute ``(profile, median_days)`` overall and for each rollup group with at least ``min_deals`` deals."""
    closed_deals = _with_features(accounts, deals.where(cycle_days() >= 0))
    histogram = closed_deals.groupBy(
        *_FEATURE_VALUES, cycle_days().alias("days")
    ).count()
    median = F.percentile("days", 0.5, F.col("count"))
    groups = histogram.rollup(*_FEATURE_VALUES).agg(
        median.alias("median_days"), F.sum("count").alias("deals")
    )
    eligible_groups = groups.where(
        (F.col("deals") >= min_deals) | F.col("tier").isNull()
    )
    return eligible_groups.select(
        _profile_key(len(_FEATURE_VALUES)).alias("profile"), "median_days"
    )


def estimate_cycles(
    model: DataFrame, accounts: DataFrame, deals: DataFrame
) -> DataFrame:
    """Add ``predicted_days`` to each deal from the most specific matching group in ``model``."""
    grid = model.agg(
        F.map_from_entries(F.collect_list(F.struct("profile", "median_days"))).alias(
            "medians"
        )
    )
    for feature, values in _FEATURE_VALUES.items():
        grid = grid.withColumn(feature, F.explode(F.lit(list(values))))
    candidate_medians = (
        F.col("medians")[_profile_key(depth)]
        for depth in range(len(_FEATURE_VALUES), -1, -1)
    )
    # Small enough to broadcast: one row for each of the 280 feature combinations.
    estimates = F.broadcast(
        grid.select(
            *_FEATURE_VALUES, F.coalesce(*candidate_medians).alias("predicted_days")
        )
    )
    return (
        _with_features(accounts, deals)
        .join(estimates, list(_FEATURE_VALUES))
        .select(*deals.columns, "predicted_days")
    )


def predict_days_to_close(
    accounts: DataFrame, deals: DataFrame, cutoff: DateOrDatetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on the deals closed before ``cutoff``, and score the rest as ``test`` or ``open`` deals.

    Deals with a close date before their creation date are excluded as data entry errors.
    """
    is_training = F.col("close_date") < date_literal(cutoff)
    deals_to_score = deals.where(
        ~has_close_date() | (~is_training & (cycle_days() >= 0))
    )
    return estimate_cycles(
        fit_median_cycles(accounts, deals.where(is_training)), accounts, deals_to_score
    ).select(
        "deal_id",
        F.when(has_close_date(), "test").otherwise("open").alias("deal_set"),
        cycle_days().alias("actual_days"),
        "predicted_days",
    )


def _with_features(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    day_of_quarter = F.datediff(
        utc_date("created_at"), utc_period_start("created_at", "quarter")
    )
    return deals_with_accounts(
        accounts, deals, company_size_bracket().alias("size")
    ).withColumns(
        {
            "tier": F.coalesce(tier_rank(), F.lit(0)),
            "week_of_quarter": F.floor(day_of_quarter / 7),
        }
    )


def _profile_key(depth: int) -> Column:
    return F.concat_ws(
        "/",
        *(F.col(feature).cast("string") for feature in list(_FEATURE_VALUES)[:depth])
    )


def query_predict_days_to_close(spark: SparkSession, folder: str) -> DataFrame:
    """Train on historical deals and predict sales cycle lengths for recently closed and all open deals."""
    return predict_days_to_close(*read_warehouse(spark, folder))
