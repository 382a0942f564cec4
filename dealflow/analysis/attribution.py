"""Last-touch revenue attribution: each deal is credited to its company's latest lead before the deal was created."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.deals import is_decided, is_won, won_arr
from dealflow.functions.exact import MONEY_TYPE, coalesce_zero
from dealflow.functions.names import company_key
from dealflow.leads.events import deduplicate_leads
from dealflow.operators.histories import SlicedHistories
from dealflow.operators.star import deals_with_accounts
from dealflow.sources.change_feed import upsert_deals
from dealflow.sources.scratch import Workspace
from dealflow.sources.tables import read_tables


def attribute_deals_to_lead_sources(
    events: DataFrame, accounts: DataFrame, deals: DataFrame
) -> DataFrame:
    """Return total and credited lead counts, and the count and ARR of attributed deals, per lead source.

    Leads and deals are unioned into one timeline per company, and each lead is forward-filled onto the deals
    that follow it. This avoids a many-to-many join, and very large companies are split into slices to limit skew.
    """
    leads = deduplicate_leads(
        events, "company", "hs_object_source", "occurred_at", "polled_at"
    ).select(
        company_key("company").alias("company_key"),
        F.coalesce("occurred_at", "polled_at").alias("moment"),
        F.lit(False).alias("is_deal"),
        F.col("event_id").alias("row_key"),
        F.struct("event_id", F.col("hs_object_source").alias("lead_source")).alias(
            "lead"
        ),
    )
    keyed_deals = deals_with_accounts(
        accounts, deals, company_key("company_name").alias("company_key")
    )
    deal_events = keyed_deals.where(F.col("company_key").isNotNull()).select(
        "company_key",
        F.col("created_at").alias("moment"),
        F.lit(True).alias("is_deal"),
        F.col("deal_id").alias("row_key"),
        "deal_stage",
        "arr_value",
    )
    with Workspace() as workspace:
        combined_events = workspace.store(
            leads.unionByName(deal_events, allowMissingColumns=True)
        )
        timelines = SlicedHistories.of(
            combined_events, "company_key", ["moment", "is_deal", "row_key"]
        )

    attributed_events = timelines.filled_forward("lead").rows.where(
        F.col("lead").isNotNull()
    )
    lead_metrics = attributed_events.groupBy("lead.event_id", "lead.lead_source").agg(
        F.count_if("is_deal").alias("deal_count"),
        F.count_if(is_won()).alias("won_deals"),
        F.sum(won_arr()).alias("won_arr"),
        F.sum(F.when(~is_decided(), F.col("arr_value"))).alias("open_arr"),
    )
    return lead_metrics.groupBy("lead_source").agg(
        F.count("*").alias("leads"),
        F.count_if(F.col("deal_count") > 0).alias("credited_leads"),
        *(F.sum(name).alias(name) for name in ("deal_count", "won_deals")),
        *(
            coalesce_zero(F.sum(name), MONEY_TYPE).alias(name)
            for name in ("won_arr", "open_arr")
        ),
    )


def query_lead_source_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deal counts and ARR attributed to each lead source, using the latest version of each deal."""
    events, accounts, deals, updates = read_tables(
        spark, folder, "lead_events", "accounts", "deals", "deal_updates"
    )
    return attribute_deals_to_lead_sources(
        events, accounts, upsert_deals(deals, updates)
    )
