"""Company entity resolution across accounts, leads and contacts, without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.columns import evaluate_once
from dealflow.functions.deals import is_decided, is_won, won_arr
from dealflow.functions.exact import MONEY_TYPE, coalesce_zero
from dealflow.functions.names import (
    PUBLIC_MAIL_HOSTS,
    extract_company_domain,
    company_key,
)
from dealflow.operators.components import connected_components
from dealflow.operators.joins import skew_aware_join
from dealflow.operators.star import accounts_with_deal_metrics
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import read_table, read_tables, read_warehouse


def find_surviving_accounts(accounts: DataFrame) -> DataFrame:
    """Return accounts that share a company key, each with the company's oldest account as ``survivor_id``."""
    keyed_accounts = _with_company_key(accounts)
    oldest_account_id = F.min(F.struct("created_at", "lead_id"))["lead_id"]
    companies = keyed_accounts.groupBy("company_key").agg(
        F.count("*").alias("group_size"), oldest_account_id.alias("survivor_id")
    )
    duplicates = skew_aware_join(
        keyed_accounts,
        companies.where(F.col("group_size") > 1),
        "company_key",
        spread_by="lead_id",
    )
    return duplicates.select("lead_id", "company_key", "group_size", "survivor_id")


def find_duplicate_accounts(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Extend :func:`find_surviving_accounts` with the number of deals that merging each account would reassign."""
    with_deal_counts = accounts_with_deal_metrics(
        find_surviving_accounts(accounts), deals, deal_count=F.count("*")
    )
    deals_to_move = coalesce_zero(
        F.when(F.col("lead_id") != F.col("survivor_id"), F.col("deal_count"))
    )
    return with_deal_counts.withColumn("deals_to_move", deals_to_move).drop(
        "deal_count"
    )


def match_leads_to_accounts(
    events: DataFrame, accounts: DataFrame, deals: DataFrame
) -> DataFrame:
    """Match leads to accounts by company key and label each ``customer``, ``open_deal``, ``known`` or ``new``."""
    account_metrics = accounts_with_deal_metrics(
        _with_company_key(accounts),
        deals,
        has_won=F.bool_or(is_won()),
        has_open=F.bool_or(~is_decided()),
        won_arr=F.sum(won_arr()),
    )
    relationship = (
        F.when(F.bool_or("has_won"), "customer")
        .when(F.bool_or("has_open"), "open_deal")
        .otherwise("known")
    )
    companies = account_metrics.groupBy("company_key").agg(
        F.count("*").alias("matched_accounts"),
        F.min("lead_id").alias("first_lead_id"),
        F.sum("won_arr").alias("won_arr"),
        relationship.alias("relationship"),
    )
    keyed_leads = events.select(
        "event_id", company_key("properties.company").alias("company_key")
    )
    joined = skew_aware_join(
        keyed_leads.distinct(),
        companies,
        "company_key",
        spread_by="event_id",
        how="left",
        keys_like=keyed_leads,
    )
    return joined.select(
        "event_id",
        coalesce_zero("matched_accounts").alias("matched_accounts"),
        "first_lead_id",
        coalesce_zero("won_arr", MONEY_TYPE).alias("won_arr"),
        F.coalesce("relationship", F.lit("new")).alias("relationship"),
    )


def cluster_contacts_by_company(
    contacts: DataFrame, public_hosts: Sequence[str] = PUBLIC_MAIL_HOSTS
) -> DataFrame:
    """Cluster contacts transitively by company name and email domain, using the lowest contact id as cluster id.

    Graph nodes are names and domains rather than contacts, and a contact with both forms an edge
    between them. A company with millions of contacts therefore reduces to a few distinct edges.
    """
    name_node = F.concat(F.lit("name:"), company_key("company"))
    domain_node = F.concat(
        F.lit("mail:"), extract_company_domain("email", public_hosts)
    )
    edges = contacts.select("contact_id", name_node.alias("a"), domain_node.alias("b"))
    singleton_node = F.concat(F.lit("self:"), F.col("contact_id").cast("string"))
    contact_nodes = edges.select(
        "contact_id", F.coalesce("a", "b", singleton_node).alias("node")
    )

    with_components = skew_aware_join(
        contact_nodes,
        connected_components(edges),
        "node",
        spread_by="contact_id",
        how="left",
    )
    members = materialize(
        with_components.select(
            "contact_id", F.coalesce("component", "node").alias("cluster")
        )
    )
    clusters = members.groupBy("cluster").agg(
        F.min("contact_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return skew_aware_join(members, clusters, "cluster", spread_by="contact_id").drop(
        "cluster"
    )


def _with_company_key(accounts: DataFrame) -> DataFrame:
    keyed_accounts = accounts.select(
        "lead_id",
        "created_at",
        evaluate_once(company_key("company_name")).alias("company_key"),
    )
    return keyed_accounts.where(F.col("company_key").isNotNull())


def query_duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts that share a company, each with the surviving account it should be merged into."""
    return find_duplicate_accounts(*read_warehouse(spark, folder))


def query_match_leads_to_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each inbound lead with its company's existing account and deal data from the warehouse."""
    return match_leads_to_accounts(
        *read_tables(spark, folder, "lead_events", "accounts", "deals")
    )


def query_company_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster CRM contacts into buying organisations by shared company names and email domains."""
    return cluster_contacts_by_company(read_table(spark, folder, "crm_contacts"))
