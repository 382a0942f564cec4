"""Win-rate reports by deal price and by account lead score."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.functions.brackets import DEAL_SIZES, deal_size_bracket, icp_band
from dealflow.functions.columns import ColumnOrName
from dealflow.functions.deals import is_decided, is_lost, is_won
from dealflow.functions.exact import rounded_ratio, widen_integer
from dealflow.operators.star import sum_deals
from dealflow.sources.tables import read_table, read_warehouse

# Win-rate matrix column names, one per deal size in ascending order.
MATRIX_COLUMNS = ("under_25k", "from_25k_to_75k", "from_75k_to_150k", "from_150k")


def win_loss_summary(deals: DataFrame, *group_by: ColumnOrName) -> DataFrame:
    """Compute won and lost deal counts, win rate in percent and average won ARR for each group."""
    return win_loss_summary_from_totals(_as_totals(deals), *group_by)


def win_loss_summary_from_totals(
    totals: DataFrame, *group_by: ColumnOrName
) -> DataFrame:
    """Compute :func:`win_loss_summary` from pre-aggregated ``deal_count`` and ``total_arr`` per stage."""

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    won = sum_if("deal_count", is_won())
    closed = F.sum("deal_count")
    grouped = totals.where(is_decided()).groupBy(*group_by)
    return grouped.agg(
        closed.alias("closed_deals"),
        won.alias("won"),
        sum_if("deal_count", is_lost()).alias("lost"),
        _percent(won, closed).alias("win_rate_pct"),
        rounded_ratio(sum_if("total_arr", is_won()), won).alias("avg_won_arr"),
    )


def win_rate_elasticity(deals: DataFrame) -> DataFrame:
    """Compute win rate by tier and deal size, and its percentage-point difference from the tier's pooled rate."""
    return win_rate_elasticity_from_totals(
        _as_totals(deals).withColumn("deal_size_bracket", deal_size_bracket())
    )


def win_rate_elasticity_from_totals(totals: DataFrame) -> DataFrame:
    """Compute :func:`win_rate_elasticity` from ``deal_count`` and ``total_arr`` per stage, tier and size."""
    summary = win_loss_summary_from_totals(totals, "contract_tier", "deal_size_bracket")
    tier_window = Window.partitionBy("contract_tier")
    won = widen_integer("won")
    closed = widen_integer("closed_deals")
    tier_won = F.sum("won").over(tier_window)
    tier_closed = F.sum("closed_deals").over(tier_window)
    # Use a common denominator so that the difference between the rates is rounded only once.
    rate_diff = _percent(won * tier_closed - closed * tier_won, closed * tier_closed)
    return summary.withColumn("win_rate_vs_tier_avg_pp", rate_diff).orderBy(
        "contract_tier", "deal_size_bracket"
    )


def win_rate_matrix(deals: DataFrame) -> DataFrame:
    """Compute win rates as fractions, with a row per tier and a column per deal size. Empty cells are null."""
    return win_rate_matrix_from_totals(
        _as_totals(deals).withColumn("deal_size_bracket", deal_size_bracket())
    )


def win_rate_matrix_from_totals(totals: DataFrame) -> DataFrame:
    """Compute :func:`win_rate_matrix` from pre-aggregated ``deal_count`` per stage, tier and size."""

    def compute_win_rate(size: str) -> Column:
        deal_count = F.when(F.col("deal_size_bracket") == size, F.col("deal_count"))
        return F.sum(deal_count * is_won().cast("int")) / F.sum(deal_count)

    rate_columns = [
        compute_win_rate(size).alias(name)
        for size, name in zip(DEAL_SIZES, MATRIX_COLUMNS, strict=True)
    ]
    return totals.where(is_decided()).groupBy("contract_tier").agg(*rate_columns)


def icp_band_win_rate(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute closed (won or lost) deal count, wins and win rate in percent for each account lead-score band."""
    measures = {"closed_deals": F.lit(1), "won": is_won().cast("int")}
    band_totals = sum_deals(
        accounts, deals.where(is_decided()), measures, [icp_band().alias("icp_band")]
    )
    return band_totals.withColumn(
        "win_rate_pct", _percent(F.col("won"), F.col("closed_deals"))
    )


def icp_score_validation(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute each band's lift (its win rate divided by the overall rate) to show whether lead scores predict wins."""
    return _with_lift(icp_band_win_rate(accounts, deals))


def icp_score_validation_from_totals(totals: DataFrame) -> DataFrame:
    """Compute :func:`icp_score_validation` from pre-aggregated ``deals`` counts per ``icp_band`` and stage."""
    closed = F.sum("deals")
    won = F.sum(F.col("deals") * is_won().cast("int"))
    metrics = (
        closed.alias("closed_deals"),
        won.alias("won"),
        _percent(won, closed).alias("win_rate_pct"),
    )
    return _with_lift(totals.where(is_decided()).groupBy("icp_band").agg(*metrics))


def _with_lift(band_totals: DataFrame) -> DataFrame:
    all_bands_window = Window.partitionBy()
    total_won = F.sum("won").over(all_bands_window)
    total_closed = F.sum("closed_deals").over(all_bands_window)
    lift = rounded_ratio(
        widen_integer("won") * total_closed,
        widen_integer("closed_deals") * total_won,
        2,
    )
    return band_totals.withColumn("lift_vs_overall", lift).orderBy("icp_band")


def _as_totals(deals: DataFrame) -> DataFrame:
    return deals.withColumns({"deal_count": F.lit(1), "total_arr": F.col("arr_value")})


def _percent(numerator: Column, denominator: Column) -> Column:
    return rounded_ratio(numerator * 100, denominator, 1)


def query_win_rate_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute win rate by tier and deal size, and its difference from the tier's pooled rate."""
    return win_rate_elasticity(read_table(spark, folder, "deals"))


def query_win_rate_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute win rates for the pricing heatmap, with tiers as rows and deal sizes as columns."""
    return win_rate_matrix(read_table(spark, folder, "deals"))


def query_won_lost_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute won and lost deal counts, win rate and average won ARR per tier."""
    return win_loss_summary(read_table(spark, folder, "deals"), "contract_tier")


def query_icp_score_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute win rate per lead-score band and its lift over the overall rate."""
    return icp_score_validation(*read_warehouse(spark, folder))
