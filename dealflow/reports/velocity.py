"""Sales velocity reports: time to close and open deal age by company size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.domain import OPEN_STAGES, SNAPSHOT_TIME
from dealflow.functions.brackets import company_size_bracket
from dealflow.functions.dates import MICROS_PER_DAY, DateOrDatetime
from dealflow.functions.deals import (
    age_micros,
    cycle_days,
    has_close_date,
    stage_order,
    won_arr,
)
from dealflow.functions.exact import rounded_ratio, widen_integer
from dealflow.operators.star import sum_deals
from dealflow.sources.tables import read_warehouse

_SUM_COLUMNS = ("deals", "cycle_days", "won_arr", "age_micros")


def sales_velocity(
    accounts: DataFrame, deals: DataFrame, as_of: DateOrDatetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute sales cycle length and won ARR per cycle day by company size, with open deal age per stage.

    A deal counts as closed if it has a close date. A bracket's closed-deal metrics repeat on each of its stage rows.
    Brackets without closed deals are excluded, and those without open deals get one row with a null stage.
    """
    return _velocity_report(stage_totals(accounts, deals, as_of))


def sales_velocity_from_totals(totals: DataFrame) -> DataFrame:
    """Compute :func:`sales_velocity` by rolling up :func:`stage_totals` grouped by additional keys."""
    grouped = totals.groupBy("company_size_bracket", "open_stage")
    return _velocity_report(
        grouped.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )


def closed_velocity(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute the closed-deal metrics of :func:`sales_velocity`, with one row per company size."""
    totals = stage_totals(accounts, deals.where(has_close_date()), SNAPSHOT_TIME)
    return totals.groupBy("company_size_bracket").agg(*_closed_deal_metrics())


def open_stage_age(
    accounts: DataFrame, deals: DataFrame, as_of: DateOrDatetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the open-deal metrics of :func:`sales_velocity`, including company sizes with no closed deals."""
    totals = stage_totals(accounts, deals.where(~has_close_date()), as_of)
    return totals.select("company_size_bracket", *_open_deal_metrics())


def velocity_order() -> list[Column]:
    """Return the report's sort keys: company size, then open stages in funnel order, then other stages by name."""
    stage = F.col("open_stage")
    return [
        F.col("company_size_bracket"),
        stage_order(stage, OPEN_STAGES),
        stage.asc_nulls_last(),
    ]


def stage_totals(
    accounts: DataFrame,
    deals: DataFrame,
    as_of: DateOrDatetime,
    account_keys: Sequence[Column] = (),
    deal_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate deals by company size, open stage and any additional keys. Closed deals have a null ``open_stage``."""
    measures = {
        "deals": F.lit(1),
        "cycle_days": cycle_days(),
        "won_arr": F.when(has_close_date(), won_arr()),
        "age_micros": widen_integer(age_micros(as_of)),
    }
    with_open_stage = deals.withColumn(
        "open_stage", F.when(~has_close_date(), F.col("deal_stage"))
    )
    size_bracket = company_size_bracket().alias("company_size_bracket")
    return sum_deals(
        accounts,
        with_open_stage,
        measures,
        [size_bracket, *account_keys],
        ["open_stage", *deal_keys],
    )


def _velocity_report(totals: DataFrame) -> DataFrame:
    # Collect each bracket's few stage rows into an array to avoid a self-join and a second scan of the deals.
    open_metrics = F.when(
        F.col("open_stage").isNotNull(), F.struct(*_open_deal_metrics())
    )
    brackets = totals.groupBy("company_size_bracket").agg(
        *_closed_deal_metrics(), F.collect_list(open_metrics).alias("stages")
    )
    report = (
        brackets.where(F.col("closed_deals") > 0)
        .select("*", F.inline_outer("stages"))
        .drop("stages")
    )
    return report.orderBy(*velocity_order())


def _closed_deal_metrics() -> list[Column]:
    closed_count = F.sum(F.when(F.col("open_stage").isNull(), F.col("deals")))
    total_cycle_days = F.sum("cycle_days")
    return [
        closed_count.alias("closed_deals"),
        rounded_ratio(total_cycle_days, closed_count, 1).alias("avg_days_to_close"),
        rounded_ratio(F.sum("won_arr") * closed_count, total_cycle_days).alias(
            "velocity_eur_per_day"
        ),
    ]


def _open_deal_metrics() -> list[Column]:
    return [
        F.col("open_stage"),
        F.col("deals").alias("open_deals"),
        rounded_ratio("age_micros", widen_integer("deals") * MICROS_PER_DAY, 1).alias(
            "avg_days_open"
        ),
    ]


def query_sales_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales cycle length and won ARR per cycle day by company size, with open deal age per stage."""
    return sales_velocity(*read_warehouse(spark, folder))


def query_closed_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales cycle length and won ARR per cycle day, with one row per company size."""
    return closed_velocity(*read_warehouse(spark, folder))


def query_open_stage_age(spark: SparkSession, folder: str) -> DataFrame:
    """Compute open deal age by company size and stage, including sizes with no closed deals."""
    return open_stage_age(*read_warehouse(spark, folder))
