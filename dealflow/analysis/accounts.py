"""Account-level analyses. Deals are pre-aggregated to one row per account before any join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.functions.brackets import icp_band
from dealflow.functions.columns import clamp
from dealflow.functions.dates import utc_date, utc_period_start
from dealflow.functions.deals import is_decided, is_lost, is_won, weighted_arr, won_arr
from dealflow.functions.exact import (
    MONEY_TYPE,
    WEIGHTED_MONEY_TYPE,
    coalesce_zero,
    safe_divide,
)
from dealflow.operators.star import accounts_with_deal_metrics
from dealflow.sources.tables import read_warehouse

_MAX_ICP_SCORE = 100


def account_summary(
    accounts: DataFrame, deals: DataFrame, columns: Sequence[str] = ("company_name",)
) -> DataFrame:
    """Return ``columns`` and deal metrics per account. Tier and health score come from the latest won deal."""
    is_open = ~is_decided()
    won_deal = F.when(
        is_won(),
        F.struct("close_date", "deal_id", "contract_tier", "expansion_signal_score"),
    )
    summary = accounts_with_deal_metrics(
        accounts,
        deals,
        won_deals=F.count_if(is_won()),
        lost_deals=F.count_if(is_lost()),
        open_deals=F.count_if(is_open),
        won_arr=F.sum(won_arr()),
        open_arr=F.sum(F.when(is_open, F.col("arr_value"))),
        weighted_open_arr=F.sum(F.when(is_open, weighted_arr())),
        customer_since=F.min(won_deal["close_date"]),
        latest_win=F.max(won_deal),
    )
    return summary.select(
        "lead_id",
        *columns,
        *(
            coalesce_zero(name).alias(name)
            for name in ("won_deals", "lost_deals", "open_deals")
        ),
        *(
            coalesce_zero(name, MONEY_TYPE).alias(name)
            for name in ("won_arr", "open_arr")
        ),
        coalesce_zero("weighted_open_arr", WEIGHTED_MONEY_TYPE).alias(
            "weighted_open_arr"
        ),
        "customer_since",
        F.col("latest_win.contract_tier").alias("current_tier"),
        F.col("latest_win.expansion_signal_score").alias("health_score"),
    )


def cohort_conversion(
    accounts: DataFrame, deals: DataFrame, horizons: tuple[int, ...] = (90, 180)
) -> DataFrame:
    """Count accounts with a deal and accounts converted within each horizon, by monthly cohort and ICP band."""
    account_metrics = accounts_with_deal_metrics(
        accounts,
        deals,
        wins=F.count_if(is_won()),
        first_win=F.min(F.when(is_won(), F.col("close_date"))),
        won_arr=F.sum(won_arr()),
    )
    days_to_win = F.datediff("first_win", utc_date("created_at"))
    cohorts = account_metrics.groupBy(
        utc_period_start("created_at", "month").alias("cohort_month"),
        icp_band().alias("icp_band"),
    )
    cohort_metrics = cohorts.agg(
        F.count("*").alias("account_count"),
        F.count("wins").alias("with_deal"),
        F.count_if(F.col("wins") > 0).alias("converted"),
        *(
            F.count_if(days_to_win <= days).alias(f"converted_{days}d")
            for days in horizons
        ),
        coalesce_zero(F.sum("won_arr"), MONEY_TYPE).alias("won_arr"),
    )
    return cohort_metrics.withColumn(
        "conversion_rate", safe_divide("converted", "account_count")
    )


def icp_threshold_sweep(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute the number of selected accounts and their share of wins for each ICP threshold from 0 to 100.

    Each account is counted once, at the highest threshold it meets; a cumulative sum gives the lower thresholds.
    """
    metrics = {
        "closed_deals": F.count("*"),
        "won": F.count_if(is_won()),
        "won_arr": F.sum(won_arr()),
    }
    # Negative scores meet no threshold but still count toward the totals.
    max_threshold_met = clamp(F.floor("icp_score"), -1, _MAX_ICP_SCORE).cast("int")
    account_metrics = accounts_with_deal_metrics(
        accounts, deals.where(is_decided()), **metrics
    ).select(
        max_threshold_met.alias("threshold"),
        F.lit(1).alias("selected_accounts"),
        *metrics,
    )
    thresholds = accounts.sparkSession.range(_MAX_ICP_SCORE + 1).select(
        F.col("id").cast("int").alias("threshold")
    )

    cumulative_window = Window.orderBy(F.desc("threshold"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    by_threshold = account_metrics.unionByName(
        thresholds, allowMissingColumns=True
    ).groupBy("threshold")
    cumulative_metrics = by_threshold.agg(
        *(
            F.coalesce(F.sum(F.sum(name)).over(cumulative_window), F.lit(0)).alias(name)
            for name in account_metrics.columns[1:]
        ),
        *(
            F.sum(F.sum(name)).over(total_window).alias(f"all_{name}")
            for name in ("won", "won_arr")
        ),
    )
    return cumulative_metrics.where(F.col("threshold") >= 0).select(
        "threshold",
        "selected_accounts",
        "closed_deals",
        "won",
        safe_divide("won", "closed_deals").alias("win_rate"),
        safe_divide("won", "all_won").alias("share_of_wins"),
        safe_divide("won_arr", "all_won_arr").alias("share_of_won_arr"),
    )


def query_account_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return deal counts, won and open ARR, first win date, and current tier and health score per account."""
    return account_summary(*read_warehouse(spark, folder))


def query_cohort_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conversion funnel from lead to first deal to first win, by monthly cohort and ICP band."""
    return cohort_conversion(*read_warehouse(spark, folder))


def query_icp_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many accounts each ICP threshold would route to reps, and their share of wins and won ARR."""
    return icp_threshold_sweep(*read_warehouse(spark, folder))
