"""Approximate quantiles and distinct counts that shuffle kilobyte-sized mergeable sketches instead of deal rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.brackets import company_size_bracket
from dealflow.functions.dates import utc_period_start
from dealflow.functions.deals import cycle_days, has_close_date
from dealflow.operators.star import deals_with_accounts
from dealflow.sources.scratch import create_temp_folder
from dealflow.sources.tables import publish_tables, read_table, read_warehouse

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_deal_quantiles(
    accounts: DataFrame, deals: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p90 and p99 of sales-cycle length and ARR for closed deals, per company size and tier.

    Each estimate is an actual value from its group, within relative error ``rank_error`` of the target rank.
    """
    size_bracket = company_size_bracket().alias("company_size_bracket")
    closed_deals = deals_with_accounts(
        accounts, deals.where(has_close_date()), size_bracket
    )
    metrics = {"cycle_days": cycle_days(), "arr_value": F.col("arr_value")}
    probabilities = list(QUANTILES.values())
    accuracy = round(1 / rank_error)
    group_quantiles = closed_deals.groupBy("company_size_bracket", "contract_tier").agg(
        F.count("*").alias("closed_deals"),
        *(
            F.percentile_approx(value.cast("double"), probabilities, accuracy).alias(
                name
            )
            for name, value in metrics.items()
        ),
    )
    per_metric = group_quantiles.unpivot(
        group_quantiles.columns[:3], list(metrics), "metric", "estimates"
    )
    estimates = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return per_metric.select(
        "company_size_bracket", "contract_tier", "metric", "closed_deals", *estimates
    )


def account_sketches(deals: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of the accounts that opened deals, per tier and month.

    At the default precision a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    return deals.groupBy(
        "contract_tier", utc_period_start("created_at", "month").alias("created_month")
    ).agg(
        F.count("*").alias("deal_count"),
        F.hll_sketch_agg("account_id", precision).alias("accounts"),
    )


def estimate_distinct_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per tier and month, with all subtotals, from any subset of stored sketches."""
    return sketches.cube("contract_tier", "created_month").agg(
        F.sum("deal_count").alias("deal_count"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("approx_accounts"),
    )


def query_approx_deal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p90 and p99 of sales-cycle length and deal value per company size and tier."""
    return estimate_deal_quantiles(*read_warehouse(spark, folder))


def query_approx_distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct accounts that opened deals per tier and month from stored sketches."""
    sketches = account_sketches(read_table(spark, folder, "deals"))
    return estimate_distinct_accounts(
        *publish_tables(
            spark, create_temp_folder(spark), {"account_sketches": sketches}
        )
    )
