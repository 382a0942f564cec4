"""Deal-level analyses: the wide fact table, and detection of stale and duplicate deals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.domain import SNAPSHOT_TIME
from dealflow.functions.brackets import (
    company_size_bracket,
    deal_size_bracket,
    icp_band,
)
from dealflow.functions.dates import MICROS_PER_DAY, DateOrDatetime, quarter_end
from dealflow.functions.deals import age_days, age_micros, cycle_days
from dealflow.operators.joins import skew_aware_join
from dealflow.operators.star import deals_with_accounts
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import read_table, read_warehouse

# Deals that match on all of these columns are duplicate entries of the same sale.
_DEAL_DEDUP_KEYS = ("account_id", "contract_tier", "arr_value", "created_at")


def build_deal_facts(
    accounts: DataFrame, deals: DataFrame, as_of: DateOrDatetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each deal with its brackets, plus cycle length and quarter end if closed, or age if open."""
    quarter_end_date = quarter_end("close_date")
    return deals_with_accounts(accounts, deals, "employee_count", "icp_score").select(
        "deal_id",
        "account_id",
        company_size_bracket().alias("company_size_bracket"),
        icp_band().alias("icp_band"),
        deal_size_bracket().alias("deal_size_bracket"),
        cycle_days().alias("cycle_days"),
        quarter_end_date.alias("quarter_end"),
        F.datediff(quarter_end_date, "close_date").alias("days_to_quarter_end"),
        age_days(as_of).alias("age_days"),
        (age_micros(as_of) / MICROS_PER_DAY).alias("exact_age_days"),
    )


def stale_open_deals(
    accounts: DataFrame,
    deals: DataFrame,
    as_of: DateOrDatetime = SNAPSHOT_TIME,
    percentile: int = 90,
) -> DataFrame:
    """Return open deals older than the given ``percentile`` of sales-cycle length for their industry and tier.

    The percentile is exact. It is computed from a histogram with one row per cycle length, not from individual deals.
    """
    group_cols = ["industry", "contract_tier"]
    durations = (cycle_days().alias("days"), age_days(as_of).alias("age_days"))
    joined = deals_with_accounts(accounts, deals, "industry")
    joined = materialize(
        joined.select("deal_id", *group_cols, "deal_stage", "arr_value", *durations)
    )
    histogram = (
        joined.where(F.col("days").isNotNull()).groupBy(*group_cols, "days").count()
    )
    group_window = Window.partitionBy(*group_cols)
    reaches_percentile = (
        F.sum("count").over(group_window.orderBy("days")) * 100
        >= F.sum("count").over(group_window) * percentile
    )
    upper_tail = histogram.withColumn("reached", reaches_percentile).where("reached")
    thresholds = materialize(
        upper_tail.groupBy(*group_cols).agg(F.min("days").alias("limit_days"))
    )

    open_deals = joined.where(F.col("days").isNull())
    stale_deals = skew_aware_join(
        open_deals, thresholds, group_cols, spread_by="deal_id"
    ).where(F.col("age_days") > F.col("limit_days"))
    return stale_deals.select(
        "deal_id", *group_cols, "deal_stage", "arr_value", "age_days", "limit_days"
    )


def find_duplicate_deals(deals: DataFrame) -> DataFrame:
    """Return deals that duplicate a lower-id deal's account, tier, ARR and creation time, and so inflate totals."""
    dedup_groups = deals.groupBy(*_DEAL_DEDUP_KEYS).agg(
        F.min("deal_id").alias("original_id"), F.count("*").alias("entries")
    )
    joined = skew_aware_join(
        deals,
        dedup_groups.where(F.col("entries") > 1),
        _DEAL_DEDUP_KEYS,
        spread_by="deal_id",
    )
    duplicates = joined.where(F.col("deal_id") != F.col("original_id"))
    return duplicates.select(
        "deal_id", "original_id", "entries", "account_id", "deal_stage", "arr_value"
    )


def query_deal_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wide deal fact table for ad hoc analysis: brackets, durations and days to quarter end."""
    return build_deal_facts(*read_warehouse(spark, folder))


def query_stale_open_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Return open deals older than the 90th-percentile sales cycle for their industry and tier."""
    return stale_open_deals(*read_warehouse(spark, folder))


def query_duplicate_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Return deals duplicated under a different id, each with the id of the original deal."""
    return find_duplicate_deals(read_table(spark, folder, "deals"))
