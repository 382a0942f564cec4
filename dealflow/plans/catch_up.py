"""End-to-end job that applies new leads, deal updates and deletions, then publishes the reports and dashboard."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dealflow.analysis.accounts import account_summary
from dealflow.domain import SNAPSHOT_TIME
from dealflow.functions.dates import DateOrDatetime
from dealflow.leads.records import DEFAULT_RUN_TIME
from dealflow.leads.scoring import SavedResponseScorer, Scorer
from dealflow.operators.joins import skew_aware_join
from dealflow.operators.star import key_by_account_id
from dealflow.plans.lead_flow import enrich_leads
from dealflow.plans.publish import export_report_tables, refresh_dashboard
from dealflow.session import run_concurrently
from dealflow.sources.change_feed import upsert_deals
from dealflow.sources.incremental import BatchTable
from dealflow.sources.schemas import DEALS, TEXT
from dealflow.sources.scratch import Workspace, create_temp_folder
from dealflow.sources.tables import (
    read_table,
    read_tables,
    read_warehouse,
    replace_warehouse,
)


@dataclass(frozen=True)
class Feeds:
    """Upstream feeds of changes to apply to the warehouse."""

    events: DataFrame
    contacts: DataFrame
    deal_updates: DataFrame
    deletions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read the feed tables from ``folder``."""
        return cls(
            *read_tables(
                spark,
                folder,
                "lead_events",
                "crm_contacts",
                "deal_updates",
                "account_deletions",
            )
        )


def refresh_dashboard_from_feeds(
    warehouse: str,
    feeds: Feeds,
    target: str,
    scorer: Scorer,
    run_time: DateOrDatetime,
    as_of: DateOrDatetime = SNAPSHOT_TIME,
) -> None:
    """Apply the feeds to ``warehouse``, then publish ``reports`` and ``dashboard`` to ``target``.

    Accepted leads are inserted as accounts, deals are upserted, and then the requested accounts are deleted with
    all their deals, even those just added. The lead flow writes its own tables to ``target/leads``. Applying the
    feeds is idempotent, and a deleted row never reappears in a later warehouse version.
    """
    spark = feeds.events.sparkSession
    enrich_leads(
        feeds.events,
        None,
        feeds.contacts,
        f"{target}/leads",
        scorer,
        run_time,
        warehouse,
    )
    _apply_changes(warehouse, feeds, rejected_deals(spark, target))
    jobs = {"reports": export_report_tables, "dashboard": refresh_dashboard}
    run_concurrently(
        spark,
        lambda name: jobs[name](spark, warehouse, f"{target}/{name}", as_of),
        jobs,
    )


def rejected_deals(spark: SparkSession, target: str) -> BatchTable:
    """Return the table where :func:`refresh_dashboard_from_feeds` quarantines deals with an unknown account."""
    return BatchTable(
        spark,
        f"{target}/rejected_deals.parquet",
        StructType([*DEALS, StructField("reason", TEXT)]),
    )


def _apply_changes(warehouse: str, feeds: Feeds, rejects: BatchTable) -> None:
    """Publish deal updates and account deletions as one new warehouse version."""
    accounts, deals = read_warehouse(rejects.spark, warehouse)
    ids_to_delete = feeds.deletions.select("lead_id").distinct()
    keep_flags = key_by_account_id(accounts, F.lit(True).alias("stays")).union(
        key_by_account_id(ids_to_delete, F.lit(False))
    )
    account_flags = keep_flags.groupBy("account_id").agg(
        F.every("stays").alias("stays")
    )
    with Workspace() as workspace:
        merged = upsert_deals(deals, feeds.deal_updates)
        flagged_deals = workspace.store(
            skew_aware_join(
                merged, account_flags, "account_id", spread_by="deal_id", how="left"
            )
        )
        orphans = flagged_deals.where(F.col("stays").isNull()).select(
            *DEALS.names, F.lit("account_id:orphan").alias("reason")
        )
        rejects.append(orphans.subtract(rejects.read()))
        replace_warehouse(
            accounts.join(ids_to_delete, "lead_id", "left_anti"),
            flagged_deals.where("stays"),
            warehouse,
        )


def query_feeds_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all feeds to a copy of the warehouse and return every account with its deal metrics."""
    warehouse = create_temp_folder(spark)
    scorer = SavedResponseScorer(read_table(spark, folder, "score_responses"))
    replace_warehouse(*read_warehouse(spark, folder), warehouse)
    refresh_dashboard_from_feeds(
        warehouse,
        Feeds.read(spark, folder),
        create_temp_folder(spark),
        scorer,
        DEFAULT_RUN_TIME,
    )
    account_columns = (
        "company_name",
        "industry",
        "employee_count",
        "icp_score",
        "created_at",
    )
    return account_summary(*read_warehouse(spark, warehouse), account_columns)
