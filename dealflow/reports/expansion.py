"""Expansion reports: upsell candidates for the next tier and the potential value of each upgrade."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.domain import HIGH_SIGNAL_THRESHOLD, QUEUE_LENGTH, UPGRADE_TARGETS
from dealflow.functions.columns import translate
from dealflow.functions.deals import has_high_signal, is_won
from dealflow.functions.exact import round_to_euros
from dealflow.operators.joins import skew_aware_join
from dealflow.operators.numbering import running_total
from dealflow.operators.star import key_by_account_id, deals_with_accounts
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import read_warehouse


def expansion_candidates(
    deals: DataFrame,
    min_signal: float = HIGH_SIGNAL_THRESHOLD,
    targets: Mapping[str, int] = UPGRADE_TARGETS,
) -> DataFrame:
    """Return won deals with a high expansion signal and ARR below their tier's upgrade target.

    Adds ``upgrade_gap`` (target minus ARR) and ``weighted_value`` (the gap times the signal score
    as a fraction). Both are exact decimals.
    """
    gap = translate("contract_tier", targets).cast("decimal(12,2)") - F.col("arr_value")
    weighted_value = (gap * F.col("expansion_signal_score") / 100).cast("decimal(20,6)")
    is_eligible = (
        is_won()
        & has_high_signal(min_signal)
        & F.col("contract_tier").isin(*targets)
        & (gap > 0)
    )
    return deals.where(is_eligible).withColumns(
        {"upgrade_gap": gap, "weighted_value": weighted_value}
    )


def top_candidates(candidates: DataFrame, length: int = QUEUE_LENGTH) -> DataFrame:
    """Return the top ``length`` candidates by weighted value with their ``expansion_rank``. Ties share a rank.

    Applying the limit first gives the same ranks and leaves only ``length`` rows for the unpartitioned window.
    """
    rank = F.rank().over(Window.orderBy(F.desc("weighted_value"))).cast("bigint")
    return (
        candidates.orderBy(*_ranking_order())
        .limit(length)
        .withColumn("expansion_rank", rank)
    )


def expansion_queue(
    accounts: DataFrame,
    deals: DataFrame,
    length: int = QUEUE_LENGTH,
    min_signal: float = HIGH_SIGNAL_THRESHOLD,
    targets: Mapping[str, int] = UPGRADE_TARGETS,
) -> DataFrame:
    """Build the account managers' upsell queue. It has one row per deal, so a company can appear more than once."""
    candidates = expansion_candidates(deals, min_signal, targets)
    account_lookup = key_by_account_id(accounts, "company_name", "industry")
    queue = top_candidates(
        _contenders(candidates, account_lookup, length), length
    ).select(
        "expansion_rank",
        "deal_id",
        "company_name",
        "industry",
        F.col("contract_tier").alias("current_tier"),
        round_to_euros("arr_value").alias("current_arr"),
        F.col("expansion_signal_score").alias("health_score"),
        round_to_euros("upgrade_gap").alias("arr_expansion_potential"),
        round_to_euros("weighted_value").alias("weighted_expansion_value"),
        F.col("close_date").alias("customer_since"),
    )
    return queue.orderBy("expansion_rank", "deal_id")


def expansion_ranking(
    accounts: DataFrame,
    deals: DataFrame,
    min_signal: float = HIGH_SIGNAL_THRESHOLD,
    targets: Mapping[str, int] = UPGRADE_TARGETS,
) -> DataFrame:
    """Rank all upsell candidates overall and within their industry, and flag each account's top candidate."""
    candidates = deals_with_accounts(
        accounts, expansion_candidates(deals, min_signal, targets), "industry"
    )
    candidates = materialize(
        candidates.select(
            "deal_id",
            "account_id",
            "industry",
            (-F.col("weighted_value")).alias("negated_value"),
        )
    )
    best_per_account = candidates.groupBy("account_id").agg(
        F.min(F.struct("negated_value", "deal_id")).alias("best")
    )
    ranked = skew_aware_join(
        candidates,
        _compute_ranks(candidates),
        ["industry", "negated_value"],
        spread_by="deal_id",
    )
    return ranked.join(
        best_per_account.select("best"),
        F.col("deal_id") == F.col("best.deal_id"),
        "left",
    ).select(
        "deal_id",
        "account_id",
        "industry",
        (-F.col("negated_value")).alias("weighted_value"),
        "overall_rank",
        "industry_rank",
        F.col("best").isNotNull().alias("best_of_account"),
    )


def _contenders(
    candidates: DataFrame, account_lookup: DataFrame, length: int
) -> DataFrame:
    """Join each account's top ``length`` candidates to its details. Spark pushes the group limit down to each task."""
    row_number = F.row_number().over(
        Window.partitionBy("account_id").orderBy(*_ranking_order())
    )
    return (
        candidates.withColumn("place", row_number)
        .where(F.col("place") <= length)
        .join(account_lookup, "account_id")
    )


def _compute_ranks(candidates: DataFrame) -> DataFrame:
    """Compute overall and industry ranks per industry and value. Ranking distinct values avoids skew from ties."""
    tie_count = F.col("ties")
    industry_counts = materialize(
        candidates.groupBy("industry", "negated_value").agg(F.count("*").alias("ties"))
    )
    overall_counts = industry_counts.groupBy("negated_value").agg(
        F.sum(tie_count).alias("ties")
    )

    def rank_values(
        value_counts: DataFrame, rank_column: str, *partition_by: str
    ) -> DataFrame:
        cumulative_counts = running_total(
            value_counts, tie_count, "negated_value", "reached", partition_by
        )
        return cumulative_counts.select(
            *partition_by,
            "negated_value",
            (F.col("reached") - tie_count + 1).alias(rank_column)
        )

    return rank_values(industry_counts, "industry_rank", "industry").join(
        rank_values(overall_counts, "overall_rank"), "negated_value"
    )


def _ranking_order() -> list[Column]:
    return [F.desc("weighted_value"), F.asc("deal_id")]


def query_expansion_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 high-signal won deals with the largest signal-weighted gap to the next tier."""
    return expansion_queue(*read_warehouse(spark, folder))


def query_expansion_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all upsell candidates overall and within their industry."""
    return expansion_ranking(*read_warehouse(spark, folder))
