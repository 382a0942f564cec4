"""Expansion revenue from existing customers, and how well the health signal predicts it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.domain import ENTRY_TIERS, HIGH_SIGNAL_THRESHOLD, TIERS
from dealflow.functions.columns import first_match
from dealflow.functions.deals import has_close_date, has_high_signal, is_won, tier_rank
from dealflow.functions.exact import MONEY_TYPE, coalesce_zero, safe_divide
from dealflow.sources.tables import read_table


def compute_expansion_intent_share(
    deals: DataFrame, min_signal: float = HIGH_SIGNAL_THRESHOLD
) -> DataFrame:
    """Return a single row with the share of won entry-tier deals that have a high health signal."""
    entry_tier_wins = deals.where(is_won() & F.col("contract_tier").isin(*ENTRY_TIERS))
    counts = entry_tier_wins.agg(
        F.count("*").alias("won_deals"),
        F.count_if(has_high_signal(min_signal)).alias("high_intent_deals"),
    )
    return counts.withColumn(
        "intent_share", safe_divide("high_intent_deals", "won_deals")
    )


def quarterly_bookings(deals: DataFrame) -> DataFrame:
    """Return won ARR per quarter and tier, split into new business (each account's first win) and expansion.

    Expansion is computed as the total minus first wins, which avoids sorting each account's deals.
    """
    wins = deals.where(is_won() & has_close_date())
    earliest_win = F.min(
        F.struct("close_date", "deal_id", "contract_tier", "arr_value")
    )
    first_wins = (
        wins.groupBy("account_id").agg(earliest_win.alias("first")).select("first.*")
    )

    def aggregate_bookings(df: DataFrame, prefix: str) -> DataFrame:
        grouped = df.groupBy(
            F.trunc("close_date", "quarter").alias("quarter_start"), "contract_tier"
        )
        return grouped.agg(
            F.count("*").alias(f"{prefix}_deals"),
            F.sum("arr_value").alias(f"{prefix}_arr"),
        )

    new_deals = coalesce_zero("new_deals")
    new_arr = coalesce_zero("new_arr", MONEY_TYPE)
    cumulative_window = Window.partitionBy("contract_tier").orderBy("quarter_start")
    bookings = aggregate_bookings(wins, "all").join(
        aggregate_bookings(first_wins, "new"),
        ["quarter_start", "contract_tier"],
        "left",
    )
    return bookings.select(
        "quarter_start",
        "contract_tier",
        new_deals.alias("new_deals"),
        (F.col("all_deals") - new_deals).alias("expansion_deals"),
        new_arr.alias("new_arr"),
        (F.col("all_arr") - new_arr).cast(MONEY_TYPE).alias("expansion_arr"),
        F.sum("all_arr")
        .over(cumulative_window)
        .cast(MONEY_TYPE)
        .alias("cumulative_arr"),
    )


def expansion_signal_validation(
    deals: DataFrame, within_days: int = 365, min_signal: float = HIGH_SIGNAL_THRESHOLD
) -> DataFrame:
    """Compute how often a win is followed by a higher-tier win for the same account, per tier and signal level.

    Wins are pre-aggregated by account and day, so the window that finds the next higher-tier win
    processes only a few rows per calendar day, regardless of how many deals the account has.
    """
    wins = deals.where(
        is_won() & has_close_date() & F.col("contract_tier").isin(*TIERS)
    )
    close_day = F.unix_date("close_date").alias("day")
    high_signal = has_high_signal(min_signal).alias("high_signal")
    daily_wins = (
        wins.groupBy("account_id", close_day, "contract_tier", high_signal)
        .count()
        .withColumn("rank", tier_rank())
    )

    rank = F.col("rank")
    lookahead_window = (
        Window.partitionBy("account_id")
        .orderBy(F.desc("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    next_upgrade_day = first_match(
        (
            rank == base_rank,
            F.min(F.when(rank > base_rank, F.col("day"))).over(lookahead_window),
        )
        for base_rank in range(1, len(TIERS))
    )
    upgradable_wins = daily_wins.withColumn(
        "wait", next_upgrade_day - F.col("day")
    ).where(rank < len(TIERS))

    upgraded_count = F.when(F.col("wait") <= within_days, F.col("count")).otherwise(0)
    return upgradable_wins.groupBy("contract_tier", "high_signal").agg(
        F.sum("count").alias("base_deals"),
        F.sum(upgraded_count).alias("upgraded_deals"),
        safe_divide(F.sum(upgraded_count), F.sum("count")).alias("upgrade_rate"),
        safe_divide(F.sum(upgraded_count * F.col("wait")), F.sum(upgraded_count)).alias(
            "avg_days_to_upgrade"
        ),
    )


def query_expansion_intent_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of won deals on the two lowest tiers that show high expansion intent."""
    return compute_expansion_intent_share(read_table(spark, folder, "deals"))


def query_quarterly_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarterly won ARR split into new business and expansion, with a running total per tier."""
    return quarterly_bookings(read_table(spark, folder, "deals"))


def query_expansion_signal_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether a high health signal on a won deal predicts a tier upgrade within a year."""
    return expansion_signal_validation(read_table(spark, folder, "deals"))
