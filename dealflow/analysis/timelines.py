"""Time-series analyses of deals. Each pre-aggregates deals by day so that later steps process few rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.domain import SNAPSHOT_TIME
from dealflow.functions.dates import DateOrDatetime, date_literal, quarter_end, utc_date
from dealflow.functions.deals import has_close_date
from dealflow.functions.exact import MONEY_TYPE, coalesce_zero, safe_divide
from dealflow.sources.tables import read_table

# Default first day of the reporting period.
HISTORY_START = date(2025, 1, 1)


def compute_quarter_end_close_share(deals: DataFrame, final_days: int = 7) -> DataFrame:
    """Compute the share of deals closed in each quarter's last ``final_days``. The null quarter is the grand total."""
    closed_deals = deals.where(has_close_date()).select(
        "close_date", quarter_end("close_date").alias("quarter_end")
    )
    flagged = closed_deals.withColumn(
        "is_late", F.datediff("quarter_end", "close_date") < final_days
    )
    counts = flagged.rollup("quarter_end").agg(
        F.count("*").alias("closed_deals"),
        F.count_if("is_late").alias("final_week_deals"),
    )
    return counts.withColumn(
        "final_week_share", safe_divide("final_week_deals", "closed_deals")
    )


def open_arr_history(
    deals: DataFrame,
    start_date: DateOrDatetime = HISTORY_START,
    end_date: DateOrDatetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Reconstruct daily snapshots of open deal count, open ARR and average age per tier.

    To avoid exploding each deal into one row per open day, emit a positive delta on its open date and
    a negative delta on its close date, then take a running sum.
    """
    start = date_literal(start_date)
    end = date_literal(end_date)
    intervals = deals.groupBy(
        "contract_tier", utc_date("created_at").alias("opened"), "close_date"
    ).agg(F.count("*").alias("deals"), F.sum("arr_value").alias("arr"))

    def build_delta(snapshot_date: Column, sign: int) -> Column:
        signed_count = F.col("deals") * sign
        amounts = {
            "deals": signed_count,
            "arr": F.col("arr") * sign,
            "opened_days": signed_count * F.unix_date("opened"),
        }
        return F.struct(
            snapshot_date.alias("snapshot_date"),
            *(value.alias(name) for name, value in amounts.items())
        )

    entry_date = F.greatest("opened", start)
    exit_date = F.greatest(F.coalesce("close_date", F.date_add(end, 1)), entry_date)
    deltas = intervals.select(
        "contract_tier",
        F.inline(F.array(build_delta(entry_date, 1), build_delta(exit_date, -1))),
    )
    date_spine = (
        deals.select("contract_tier")
        .distinct()
        .withColumn("snapshot_date", F.explode(F.sequence(start, end)))
    )
    daily_deltas = deltas.where(F.col("snapshot_date") <= end).unionByName(
        date_spine, allowMissingColumns=True
    )

    cumulative_window = Window.partitionBy("contract_tier").orderBy("snapshot_date")
    running_totals = daily_deltas.groupBy("snapshot_date", "contract_tier").agg(
        *(
            F.sum(F.sum(name)).over(cumulative_window).alias(name)
            for name in ("deals", "arr", "opened_days")
        )
    )
    total_age = F.col("deals") * F.unix_date("snapshot_date") - F.col("opened_days")
    return running_totals.select(
        "snapshot_date",
        "contract_tier",
        coalesce_zero("deals").alias("open_deals"),
        coalesce_zero("arr", MONEY_TYPE).alias("open_arr"),
        safe_divide(total_age, "deals").alias("avg_days_open"),
    )


def time_to_close_curve(
    deals: DataFrame, as_of: DateOrDatetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per tier: the probability that a deal is still open after N days.

    Averaging only closed deals underestimates the sales cycle, because slow deals are still open. Deals
    not closed by ``as_of`` are therefore right-censored at their observed age.
    """
    as_of_date = date_literal(as_of)
    duration = F.datediff(F.least("close_date", as_of_date), utc_date("created_at"))
    daily_counts = (
        deals.where(duration >= 0)
        .groupBy("contract_tier", duration.alias("day_number"))
        .agg(
            F.count("*").alias("deals"),
            F.count_if(F.col("close_date") <= as_of_date).alias("closed_deals"),
        )
    )
    tier_window = Window.partitionBy("contract_tier")
    at_risk = F.sum("deals").over(tier_window.orderBy(F.desc("day_number")))
    risk_table = daily_counts.select(
        "contract_tier", "day_number", at_risk.alias("at_risk"), "closed_deals"
    )
    survival_prob = F.product(1 - F.col("closed_deals") / F.col("at_risk")).over(
        tier_window.orderBy("day_number")
    )
    return risk_table.where(F.col("closed_deals") > 0).withColumn(
        "still_open", survival_prob
    )


def query_quarter_end_close_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of deals closed in the final week of the quarter, per quarter and overall."""
    return compute_quarter_end_close_share(read_table(spark, folder, "deals"))


def query_open_arr_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily open-deal metrics per tier for the reporting period."""
    return open_arr_history(read_table(spark, folder, "deals"))


def query_time_to_close_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that a deal is still open after N days, per tier."""
    return time_to_close_curve(read_table(spark, folder, "deals"))
