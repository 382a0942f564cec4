"""Publishing reports and dashboard tables for downstream tools.

Each run builds a complete set of tables and publishes it with a single rename to ``<target>/version=<n>``. Consumers
read the highest version, so they always see a complete export, even if a run fails partway through.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealflow.domain import SNAPSHOT_TIME
from dealflow.functions.dates import DateOrDatetime
from dealflow.measures import dashboard
from dealflow.measures.slicing import CONVERSION
from dealflow.reports.expansion import expansion_queue
from dealflow.reports.velocity import sales_velocity, velocity_order
from dealflow.reports.win_rates import (
    icp_score_validation,
    win_rate_matrix_from_totals,
    win_loss_summary_from_totals,
    win_rate_elasticity,
)
from dealflow.session import run_concurrently
from dealflow.sources import files
from dealflow.sources.exports import read_files, write_files
from dealflow.sources.scratch import Workspace, create_temp_folder, write_and_reread
from dealflow.sources.tables import read_warehouse

REPORT_FORMATS = ("parquet", "csv")

# Summary columns for each report: (label, detail, primary metric).
_REPORT_DIGESTS = {
    "sales_velocity": ("company_size_bracket", "open_stage", "velocity_eur_per_day"),
    "expansion_queue": ("company_name", "current_tier", "weighted_expansion_value"),
    "win_rate_elasticity": ("contract_tier", "deal_size_bracket", "win_rate_pct"),
    "icp_score_validation": ("icp_band", None, "lift_vs_overall"),
}

# Dashboard tables projected from the single row of headline metrics.
_HEADLINE_TABLES = {
    "overview/cards": dashboard.CARD_COLUMNS,
    "expansion/gauge": dashboard.GAUGE_COLUMNS,
    "pricing/conversion_card": (CONVERSION,),
}


def export_report_tables(
    spark: SparkSession,
    warehouse: str,
    target: str,
    as_of: DateOrDatetime = SNAPSHOT_TIME,
) -> dict[tuple[str, str], DataFrame]:
    """Write the four reports to ``version=<n>/<format>/<report>``, and read them back keyed by ``(format, report)``.

    Row order is not guaranteed when reading files, so each row includes its ``row_position`` in the report.
    """
    accounts, deals = read_warehouse(spark, warehouse)
    reports = {
        "sales_velocity": (sales_velocity(accounts, deals, as_of), velocity_order()),
        "expansion_queue": (
            expansion_queue(accounts, deals),
            ["expansion_rank", "deal_id"],
        ),
        "win_rate_elasticity": (
            win_rate_elasticity(deals),
            ["contract_tier", "deal_size_bracket"],
        ),
        "icp_score_validation": (icp_score_validation(accounts, deals), ["icp_band"]),
    }
    version_path = files.next_partition_path(spark, target, "version")
    with files.staged(spark, version_path) as staging_path:

        def export_report(name: str) -> StructType:
            report, order_by = reports[name]
            numbered = report.select(
                F.row_number().over(Window.orderBy(*order_by)).alias("row_position"),
                "*",
            )
            stored = write_and_reread(numbered, f"{staging_path}/parquet/{name}")
            write_files(stored, f"{staging_path}/csv/{name}", "csv")
            return stored.schema

        schemas = run_concurrently(spark, export_report, reports)
    return {
        (file_format, name): read_files(
            spark, f"{version_path}/{file_format}/{name}", file_format, schema
        )
        for file_format in REPORT_FORMATS
        for name, schema in zip(reports, schemas, strict=True)
    }


def refresh_dashboard(
    spark: SparkSession,
    warehouse: str,
    target: str,
    as_of: DateOrDatetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Write the three pages' tables to ``version=<n>/<page>/<table>``, and return the headline metrics.

    Deals are scanned four times: once for all tables that don't need accounts, and once for each of the others.
    """
    accounts, deals = read_warehouse(spark, warehouse)
    version_path = files.next_partition_path(spark, target, "version")
    with files.staged(spark, version_path) as staging_path, Workspace() as workspace:

        def write_tables(tables: dict[str, DataFrame]) -> list[DataFrame]:
            return run_concurrently(
                spark,
                lambda name: write_and_reread(tables[name], f"{staging_path}/{name}"),
                tables,
            )

        totals = workspace.store(dashboard.deal_totals(deals, as_of))
        headline, *_ = write_tables(
            {
                "headline": dashboard.headline_metrics(totals, accounts, deals),
                "overview/stage_funnel": dashboard.stage_funnel_from_totals(totals),
                "overview/cycle_by_company_size": dashboard.cycle_by_company_size(
                    accounts, deals
                ),
                "expansion/upsell_queue": expansion_queue(accounts, deals),
                "pricing/win_rate_matrix": win_rate_matrix_from_totals(totals),
                "pricing/won_lost_by_tier": win_loss_summary_from_totals(
                    totals, "contract_tier"
                ),
            }
        )
        write_tables(
            {
                name: headline.select(*columns)
                for name, columns in _HEADLINE_TABLES.items()
            }
        )
    return read_files(spark, f"{version_path}/headline", "parquet", headline.schema)


def query_export_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four reports as Parquet and CSV, and return a summary of each row read back."""

    def summarize_report(
        file_format: str, report_name: str, df: DataFrame
    ) -> DataFrame:
        label_col, detail_col, metric_col = _REPORT_DIGESTS[report_name]
        return df.select(
            F.lit(file_format).alias("file_format"),
            F.lit(report_name).alias("report"),
            "row_position",
            F.col(label_col).alias("label"),
            (F.col(detail_col) if detail_col else F.lit(None).cast("string")).alias(
                "detail"
            ),
            F.col(metric_col).cast("double").alias("figure"),
        )

    exported = export_report_tables(spark, folder, create_temp_folder(spark))
    return reduce(
        DataFrame.union, (summarize_report(*key, df) for key, df in exported.items())
    )


def query_refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all dashboard tables, and return the metrics for the headline cards and the expansion gauge."""
    return refresh_dashboard(spark, folder, create_temp_folder(spark))
