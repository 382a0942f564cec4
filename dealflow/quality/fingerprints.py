"""Twelve fingerprint metrics for detecting drift in warehouse data or report logic."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.domain import SNAPSHOT_TIME, TOP_TIER
from dealflow.functions.brackets import deal_size_bracket, icp_band
from dealflow.functions.columns import translate
from dealflow.functions.dates import DateOrDatetime
from dealflow.functions.deals import has_close_date
from dealflow.reports.expansion import expansion_queue
from dealflow.reports.velocity import stage_totals, sales_velocity_from_totals
from dealflow.reports.win_rates import (
    win_rate_elasticity_from_totals,
    icp_score_validation_from_totals,
)
from dealflow.session import run_concurrently
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import read_warehouse


def dataset_fingerprint(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Return both row counts, total ARR to the cent and the open deal count as ``(label, value)`` strings."""
    return _dataset_metrics(accounts, _price_totals(deals))


def warehouse_fingerprints(
    accounts: DataFrame, deals: DataFrame, as_of: DateOrDatetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the :func:`dataset_fingerprint` plus the row count and key metrics of each of the four reports.

    Deals are scanned three times: once for the expansion queue, and once for each of two small aggregates
    (with and without the account join) that are materialized eagerly and concurrently in scratch space.
    """
    aggregates = [
        _price_totals(deals),
        stage_totals(
            accounts, deals, as_of, [icp_band().alias("icp_band")], ["deal_stage"]
        ),
    ]
    price_totals, segment_totals = run_concurrently(
        deals.sparkSession, materialize, aggregates
    )
    row_count = F.count("*")
    win_rate = F.col("win_rate_pct").cast("decimal(4,1)").cast("string")
    queue_order = F.struct("expansion_rank", "deal_id")
    rates_by_band = F.sort_array(
        F.collect_list(F.struct("icp_band", win_rate.alias("rate")))
    )["rate"]
    fingerprints = [
        _dataset_metrics(accounts, price_totals),
        _aggregate_and_unpivot(
            sales_velocity_from_totals(segment_totals), velocity_rows=row_count
        ),
        _aggregate_and_unpivot(
            expansion_queue(accounts, deals),
            expansion_rows=row_count,
            top_company=F.min_by("company_name", queue_order),
            top_weighted_value=F.min_by("weighted_expansion_value", queue_order),
        ),
        _aggregate_and_unpivot(
            win_rate_elasticity_from_totals(price_totals),
            elasticity_rows=row_count,
            enterprise_win_rate=F.min_by(
                win_rate,
                F.when(F.col("contract_tier") == TOP_TIER, F.col("deal_size_bracket")),
            ),
        ),
        _aggregate_and_unpivot(
            icp_score_validation_from_totals(segment_totals),
            icp_rows=row_count,
            icp_win_rates=F.when(row_count > 0, F.concat_ws(",", rates_by_band)),
        ),
    ]
    return reduce(DataFrame.unionByName, fingerprints)


def reconcile_fingerprints(
    accounts: DataFrame,
    deals: DataFrame,
    expected: Mapping[str, str | None],
    as_of: DateOrDatetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Compare all twelve fingerprints with ``expected``. Labels missing from it are expected to be null."""
    actual_value = F.col("value")
    expected_value = translate("label", expected).cast("string")
    return warehouse_fingerprints(accounts, deals, as_of).select(
        "label",
        actual_value.alias("actual"),
        expected_value.alias("expected"),
        actual_value.eqNullSafe(expected_value).alias("passed"),
    )


def _price_totals(deals: DataFrame) -> DataFrame:
    return deals.groupBy(
        "deal_stage", "contract_tier", deal_size_bracket().alias("deal_size_bracket")
    ).agg(
        F.count("*").alias("deal_count"),
        F.sum("arr_value").alias("total_arr"),
        F.count_if(~has_close_date()).alias("open_deals"),
    )


def _dataset_metrics(accounts: DataFrame, totals: DataFrame) -> DataFrame:
    deal_count, open_deal_count = (
        F.zeroifnull(F.sum(name)) for name in ("deal_count", "open_deals")
    )
    deal_metrics = _aggregate_and_unpivot(
        totals,
        deals=deal_count,
        total_arr=F.sum("total_arr"),
        open_deals=open_deal_count,
    )
    return _aggregate_and_unpivot(accounts, accounts=F.count("*")).unionByName(
        deal_metrics
    )


def _aggregate_and_unpivot(df: DataFrame, **aggregates: Column) -> DataFrame:
    metrics = df.agg(
        *(value.cast("string").alias(label) for label, value in aggregates.items())
    )
    return metrics.unpivot([], list(aggregates), "label", "value")


def query_warehouse_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the twelve warehouse fingerprints to use as a baseline for later validations."""
    return warehouse_fingerprints(*read_warehouse(spark, folder))
