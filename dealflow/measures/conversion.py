"""ICP conversion, the only account-level measure: the rate at which high-fit leads become customers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.domain import PRIORITY_SCORE
from dealflow.functions.brackets import company_size_bracket
from dealflow.functions.columns import ColumnOrName
from dealflow.functions.deals import is_won
from dealflow.functions.exact import coalesce_zero, safe_divide
from dealflow.operators.star import accounts_with_deal_metrics
from dealflow.sources.tables import read_warehouse


def is_high_fit(min_score: float = PRIORITY_SCORE) -> Column:
    """Check whether the account's ICP score is high enough to route it to a sales rep."""
    return F.col("icp_score") >= min_score


def converted_accounts(
    accounts: DataFrame,
    deals: DataFrame,
    deal_columns: Sequence[str] = (),
    min_score: float = PRIORITY_SCORE,
) -> DataFrame:
    """Return high-fit accounts with a won deal, one row per distinct combination of account and ``deal_columns``."""
    won_accounts = (
        deals.where(is_won())
        .select(F.col("account_id").alias("lead_id"), *deal_columns)
        .distinct()
    )
    return accounts.where(is_high_fit(min_score)).join(won_accounts, "lead_id")


def icp_conversion_rate(
    accounts: DataFrame,
    deals: DataFrame,
    group_by: Sequence[ColumnOrName] = (),
    min_score: float = PRIORITY_SCORE,
) -> DataFrame:
    """Compute the share of high-fit accounts with a won deal per group, or 0 for groups with no high-fit accounts."""
    with_wins = accounts_with_deal_metrics(
        accounts, deals.where(is_won()), wins=F.count("*")
    )
    high_fit = is_high_fit(min_score)
    counts = with_wins.groupBy(*group_by).agg(
        F.count_if(high_fit).alias("high_fit_accounts"),
        F.count_if(high_fit & (F.col("wins") > 0)).alias("converted_accounts"),
    )
    return counts.withColumn("conversion_rate", conversion_ratio())


def conversion_ratio() -> Column:
    """Divide converted accounts by high-fit accounts, returning 0 if either count is null or zero."""
    return coalesce_zero(
        safe_divide("converted_accounts", "high_fit_accounts"), "double"
    )


def query_converted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the high-fit accounts that became customers, as detail rows for the conversion card."""
    converted = converted_accounts(*read_warehouse(spark, folder))
    return converted.select("lead_id", "company_name", "industry", "icp_score")


def query_icp_conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of high-fit accounts with a won deal, by industry and company size."""
    group_by = ["industry", company_size_bracket().alias("company_size_bracket")]
    return icp_conversion_rate(*read_warehouse(spark, folder), group_by)
