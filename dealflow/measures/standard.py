"""Named queries for the standard weekly reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.domain import READINESS_TARGET
from dealflow.measures.slicing import slice_measures
from dealflow.sources.tables import read_table, read_warehouse


def query_weighted_arr(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability-weighted ARR of all deals, including won and lost, by industry and tier."""
    accounts, deals = read_warehouse(spark, folder)
    return slice_measures(
        accounts, deals, ["industry", "contract_tier"], ["deal_count", "weighted_arr"]
    )


def query_average_days_to_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average sales cycle length by industry and tier."""
    by = ["industry", "contract_tier"]
    measures = ["dated_deals", "avg_days_to_close"]
    slices = slice_measures(*read_warehouse(spark, folder), by, measures)
    return slices.withColumnRenamed("dated_deals", "closed_deals")


def query_expansion_readiness_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average expansion signal of won deals below the top tier, by industry and company size."""
    by = ["industry", "company_size_bracket"]
    measures = ["upgradeable_deals", "readiness_index"]
    slices = slice_measures(*read_warehouse(spark, folder), by, measures)
    return slices.withColumn("healthy", F.col("readiness_index") > READINESS_TARGET)


def query_open_deal_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average age at snapshot time of deals without a close date, by tier and stage."""
    by = ["contract_tier", "deal_stage"]
    measures = ["undated_deals", "avg_days_open"]
    filters = {"close_date": F.col("close_date").isNull()}
    slices = slice_measures(
        None, read_table(spark, folder, "deals"), by, measures, filters
    )
    return slices.withColumnRenamed("undated_deals", "open_deals")


def query_total_won_arr(spark: SparkSession, folder: str) -> DataFrame:
    """Return ARR by tier and stage, alongside each tier's total won ARR."""
    by = ["contract_tier", "deal_stage"]
    measures = ["total_arr", "won_arr"]
    slices = slice_measures(None, read_table(spark, folder, "deals"), by, measures)
    return slices.withColumnRenamed("total_arr", "stage_arr")


def query_overall_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the win rate by industry and deal creation month."""
    by = ["industry", "created_month"]
    measures = ["decided_deals", "won_deals", "win_rate"]
    slices = slice_measures(*read_warehouse(spark, folder), by, measures)
    return slices.withColumnsRenamed(
        {"decided_deals": "closed_deals", "won_deals": "won"}
    )


def query_open_arr(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ARR of undecided deals by lead-score band and tier."""
    by = ["icp_band", "contract_tier"]
    measures = ["undecided_deals", "open_arr"]
    slices = slice_measures(*read_warehouse(spark, folder), by, measures)
    return slices.withColumnRenamed("undecided_deals", "open_deals")


def query_slice_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return all dashboard measures by industry and stage, for Growth and Scale deals with headcount over 50."""
    filters = {
        "employee_count": F.col("employee_count") > 50,
        "contract_tier": F.col("contract_tier").isin("Growth", "Scale"),
    }
    return slice_measures(
        *read_warehouse(spark, folder), ["industry", "deal_stage"], filters=filters
    )
