"""Warehouse maintenance between reloads. Each job publishes a new version and leaves its input unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.analysis.companies import find_surviving_accounts
from dealflow.operators.joins import skew_aware_join
from dealflow.operators.star import key_by_account_id
from dealflow.sources.change_feed import upsert_deals
from dealflow.sources.scratch import materialize, create_temp_folder
from dealflow.sources.tables import (
    publish_tables,
    read_tables,
    read_warehouse,
    replace_warehouse,
)


def exclude_accounts(
    accounts: DataFrame, deals: DataFrame, deletions: DataFrame
) -> list[DataFrame]:
    """Return both tables, excluding the accounts whose ``lead_id`` is in ``deletions`` and all their deals."""
    ids_to_delete = deletions.select("lead_id").distinct()
    return [
        accounts.join(ids_to_delete, "lead_id", "left_anti"),
        skew_aware_join(
            deals,
            key_by_account_id(ids_to_delete),
            "account_id",
            spread_by="deal_id",
            how="left_anti",
        ),
    ]


def cascade_delete(
    accounts: DataFrame, deals: DataFrame, deletions: DataFrame, target: str
) -> list[DataFrame]:
    """Publish the result of :func:`exclude_accounts` to ``target``, and return both stored tables.

    Earlier versions still contain the rows. If erasure is legally required, those versions must be expired too.
    """
    return replace_warehouse(*exclude_accounts(accounts, deals, deletions), target)


def merge_deal_updates(deals: DataFrame, updates: DataFrame, target: str) -> DataFrame:
    """Upsert the latest version of each changed or new deal, then publish and return the stored table."""
    return publish_tables(
        deals.sparkSession, target, {"deals": upsert_deals(deals, updates)}
    )[0]


def with_change_type(
    merged: DataFrame, deals: DataFrame, updates: DataFrame
) -> DataFrame:
    """Mark each merged deal as ``inserted``, ``updated`` or ``kept`` in the column ``change_type``."""
    existing = deals.select("deal_id", F.lit("updated").alias("change_type"))
    changes = (
        updates.select("deal_id")
        .distinct()
        .join(existing, "deal_id", "left")
        .fillna("inserted")
    )
    return merged.join(changes, "deal_id", "left").fillna({"change_type": "kept"})


def merge_duplicate_accounts(
    accounts: DataFrame, deals: DataFrame, target: str
) -> list[DataFrame]:
    """Keep each company's oldest account, reassign its duplicates' deals to it, and publish the warehouse."""
    survivor_map = find_surviving_accounts(accounts).select("lead_id", "survivor_id")
    duplicates = materialize(
        survivor_map.where(F.col("lead_id") != F.col("survivor_id"))
    )
    joined = skew_aware_join(
        deals,
        key_by_account_id(duplicates, "survivor_id"),
        "account_id",
        spread_by="deal_id",
        how="left",
    )
    reassigned_deals = joined.withColumn(
        "account_id", F.coalesce("survivor_id", "account_id")
    )
    return replace_warehouse(
        accounts.join(duplicates, "lead_id", "left_anti"), reassigned_deals, target
    )


def _list_warehouse_rows(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    deal_rows = deals.select(F.lit("deals"), "deal_id", "account_id", "arr_value")
    account_rows = accounts.select(F.lit("accounts"), "lead_id", "lead_id", F.lit(None))
    return deal_rows.union(account_rows).toDF(
        "table_name", "row_key", "lead_id", "arr_value"
    )


def query_cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse rows remaining after deleting the requested accounts and all their deals."""
    tables = read_tables(spark, folder, "accounts", "deals", "account_deletions")
    return _list_warehouse_rows(*cascade_delete(*tables, create_temp_folder(spark)))


def query_merge_deal_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deals table after applying the change feed, with each row's change type."""
    deals, updates = read_tables(spark, folder, "deals", "deal_updates")
    return with_change_type(
        merge_deal_updates(deals, updates, create_temp_folder(spark)), deals, updates
    )


def query_merge_duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse rows remaining after merging each company's duplicates into its oldest account."""
    return _list_warehouse_rows(
        *merge_duplicate_accounts(
            *read_warehouse(spark, folder), create_temp_folder(spark)
        )
    )
