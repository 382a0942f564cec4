"""Joins between accounts and their deals. Deals without a matching account are dropped."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.columns import ColumnOrName
from dealflow.operators.joins import skew_aware_join
from dealflow.session import fits_broadcast


def key_by_account_id(accounts: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the given account columns, with ``lead_id`` aliased to the deals' join key ``account_id``."""
    return accounts.select(F.col("lead_id").alias("account_id"), *columns)


def deals_with_accounts(
    accounts: DataFrame, deals: DataFrame, *account_columns: ColumnOrName
) -> DataFrame:
    """Join each deal to the given columns of its account, salting skewed account keys."""
    return skew_aware_join(
        deals,
        key_by_account_id(accounts, *account_columns),
        "account_id",
        spread_by="deal_id",
    )


def sum_deals(
    accounts: DataFrame,
    deals: DataFrame,
    amounts: Mapping[str, Column],
    account_keys: Sequence[ColumnOrName] = (),
    deal_keys: Sequence[str] = (),
) -> DataFrame:
    """Sum per-deal ``amounts`` by account and deal attributes.

    If the accounts are too large to broadcast, deals are pre-aggregated per account. Each account then
    contributes one row per combination of ``deal_keys`` to the join, however many deals it has.
    """
    attributes = key_by_account_id(accounts, *account_keys)
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    if not fits_broadcast(attributes):
        deals = deals.groupBy(*dict.fromkeys(["account_id", *deal_keys])).agg(*sums)
        sums = [F.sum(name).alias(name) for name in amounts]
    return (
        deals.join(attributes, "account_id")
        .groupBy(*attributes.columns[1:], *deal_keys)
        .agg(*sums)
    )


def accounts_with_deal_metrics(
    accounts: DataFrame, deals: DataFrame, **metrics: Column
) -> DataFrame:
    """Add the named deal aggregates to each account. They are null for accounts without deals."""
    aggregations = [metric.alias(name) for name, metric in metrics.items()]
    return accounts.join(
        deals.groupBy(F.col("account_id").alias("lead_id")).agg(*aggregations),
        "lead_id",
        "left",
    )


def denormalize_warehouse(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Return one row per deal joined to its account, plus one row per account without deals."""
    accounts = accounts.withColumnRenamed("created_at", "account_created_at")
    deals = deals.withColumnsRenamed(
        {"account_id": "lead_id", "created_at": "deal_created_at"}
    )
    without_deals = accounts.join(
        deals.select("lead_id").distinct(), "lead_id", "left_anti"
    )
    with_deals = skew_aware_join(deals, accounts, "lead_id", spread_by="deal_id")
    return without_deals.unionByName(with_deals, allowMissingColumns=True)
