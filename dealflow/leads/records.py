"""Persist accepted leads: one staging log row and one new account per lead."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dealflow.functions.dates import DateOrDatetime, timestamp_literal
from dealflow.leads.outcomes import read_accepted_leads
from dealflow.sources.accounts import AccountStore
from dealflow.sources.incremental import BatchTable
from dealflow.sources.scratch import Workspace, create_temp_folder
from dealflow.sources.tables import read_table

# Timestamp that the named queries write to new rows. It is fixed to keep their results reproducible.
DEFAULT_RUN_TIME = datetime(2026, 10, 5, tzinfo=UTC)

STAGING_LOG_SCHEMA = (
    "logged_at timestamp, contact_id bigint, company_name string, industry string, employee_range string, "
    "icp_score decimal(5,2), bdr_ai_snippet string, lead_routing string"
)


def get_staging_log_table(spark: SparkSession, target: str) -> BatchTable:
    """Return the staging log table in ``target``, the audit trail between the CRM and the warehouse."""
    return BatchTable(spark, f"{target}/staging_log.parquet", STAGING_LOG_SCHEMA)


def staging_log(
    accepted: DataFrame, target: str, run_time: DateOrDatetime
) -> DataFrame:
    """Append the leads and their routing decisions to the staging log, and return the full log."""
    log_table = get_staging_log_table(accepted.sparkSession, target)
    log_table.append(accepted.withColumn("logged_at", timestamp_literal(run_time)))
    return log_table.read()


def append_accounts(
    accounts: DataFrame, accepted: DataFrame, target: str, created_at: DateOrDatetime
) -> DataFrame:
    """Insert one account per lead, without deduplicating companies, and return ``(event_id, lead_id)``.

    Rows of ``accounts`` missing from the table in ``target`` are loaded first. The returned id mapping is stored
    alongside that table. This is not idempotent; use ``LeadFlow`` to skip leads inserted by an earlier run.
    """
    spark = accounts.sparkSession
    account_store = AccountStore(spark, target)
    account_store.take_in(accounts)
    with Workspace() as workspace:
        id_mapping_df = account_store.insert(
            workspace.store(
                accepted.withColumn("created_at", timestamp_literal(created_at))
            ),
            uuid.uuid4().hex,
        )
    lead_ids_table = BatchTable(
        spark, f"{target}/lead_ids.parquet", "event_id bigint, lead_id bigint"
    )
    return lead_ids_table.read_batch(lead_ids_table.append(id_mapping_df))


def query_staging_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append every accepted lead and its routing decision to the staging log, and return the log."""
    return staging_log(
        read_accepted_leads(spark, folder), create_temp_folder(spark), DEFAULT_RUN_TIME
    )


def query_append_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the accepted leads and return the accounts table, with the source event id of each new account."""
    target = create_temp_folder(spark)
    accounts = read_table(spark, folder, "accounts")
    accepted = read_accepted_leads(spark, folder)
    id_mapping_df = append_accounts(accounts, accepted, target, DEFAULT_RUN_TIME)
    return read_table(spark, target, "accounts").join(id_mapping_df, "lead_id", "left")
