"""Monitoring metrics for inbound leads and scoring model reliability."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.brackets import ROUTES, lead_route
from dealflow.functions.columns import evaluate_once
from dealflow.functions.dates import utc_period_start
from dealflow.functions.exact import safe_divide
from dealflow.functions.names import company_key
from dealflow.leads.events import deduplicate_leads
from dealflow.leads.responses import parse_response_text, parse_score_responses
from dealflow.leads.scoring import SavedResponseScorer
from dealflow.operators.histories import SlicedHistories
from dealflow.operators.joins import skew_aware_join
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import read_table, read_tables

_RESPONSE_ERROR_STATUSES = ("no_text", "bad_json", "no_score", "score_range")


def compute_routing_mix_by_source(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute lead counts per route, unscored counts and the mean score by polling week and lead source."""
    scored = parse_response_text(
        SavedResponseScorer(responses)(deduplicate_leads(events))
    )
    week = utc_period_start("polled_at", "week")
    source = F.col("hs_object_source")
    return scored.groupBy(week.alias("week_start"), source.alias("lead_source")).agg(
        F.count("*").alias("leads"),
        *(
            F.count_if(F.col("lead_routing") == route).alias(route.lower())
            for route in reversed(ROUTES)
        ),
        F.count_if(F.col("icp_score").isNull()).alias("unscored"),
        safe_divide(F.sum("icp_score"), F.count("icp_score")).alias("avg_score"),
    )


def rescoring_stability(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the score range and number of route changes for each contact scored more than once."""
    scores = parse_score_responses(responses).where(F.col("icp_score").isNotNull())
    event_contacts = events.groupBy("event_id").agg(
        F.min("contact_id").alias("contact_id")
    )
    contact_scores = skew_aware_join(
        scores, event_contacts, "event_id", spread_by="response_id", keys_like=responses
    )
    # Materialize first: SlicedHistories reads its input twice and would otherwise reparse every response.
    contact_scores = materialize(
        contact_scores.select("contact_id", "response_id", "icp_score")
    )
    history = SlicedHistories.of(
        contact_scores, "contact_id", ["response_id"]
    ).with_previous("icp_score", "previous_score")
    contact_stats = history.rows.groupBy("contact_id").agg(
        F.count("*").alias("scored_responses"),
        F.min("icp_score").alias("min_score"),
        F.max("icp_score").alias("max_score"),
        lead_route(F.min_by("icp_score", "response_id")).alias("first_route"),
        lead_route(F.max_by("icp_score", "response_id")).alias("last_route"),
        F.count_if(lead_route() != lead_route("previous_score")).alias("route_changes"),
    )
    return contact_stats.where(F.col("scored_responses") > 1)


def compute_scoring_model_health(responses: DataFrame) -> DataFrame:
    """Compute call counts, error counts by type, valid response rate and mean score per model and week."""
    status = F.col("status")
    week = utc_period_start("responded_at", "week")
    grouped = parse_score_responses(responses).groupBy(
        "model_name", week.alias("week_start")
    )
    return grouped.agg(
        F.count("*").alias("calls"),
        *(
            F.count_if(status == error_status).alias(error_status)
            for error_status in _RESPONSE_ERROR_STATUSES
        ),
        safe_divide(F.count("icp_score"), F.count("*")).alias("usable_share"),
        safe_divide(F.sum("icp_score"), F.count("icp_score")).alias("avg_score"),
    )


def find_frequent_lead_companies(
    events: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find companies that exceed ``min_share`` of all leads with a company name, using a fixed-size sketch.

    The error in each estimated share is less than ``min_share / 4``, so the result includes every company
    above ``min_share`` and none below ``min_share / 2``.
    """
    keys = (
        deduplicate_leads(events)
        .select(evaluate_once(company_key("company")).alias("company_key"))
        .dropna()
    )
    # The count error of a frequent-items sketch with n counters is less than 3.5 / n of the total.
    num_counters = math.ceil(3.5 / (min_share / 4))
    top_k = F.call_function(
        "approx_top_k",
        F.col("company_key"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(num_counters),
    )
    sketch = keys.agg(top_k.alias("top"), F.count("company_key").alias("total_leads"))
    candidates = sketch.select(
        F.inline("top").alias("company_key", "approx_leads"), "total_leads"
    )
    return candidates.where(
        F.col("approx_leads") >= 0.75 * min_share * F.col("total_leads")
    )


def query_routing_mix_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Count priority, nurture, disqualified and unscored leads by week and lead source."""
    return compute_routing_mix_by_source(
        *read_tables(spark, folder, "lead_events", "score_responses")
    )


def query_rescoring_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Report routing stability for contacts scored more than once."""
    return rescoring_stability(
        *read_tables(spark, folder, "lead_events", "score_responses")
    )


def query_scoring_model_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report weekly invalid response counts and mean scores per model to monitor errors and drift."""
    return compute_scoring_model_health(read_table(spark, folder, "score_responses"))


def query_frequent_lead_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Find high-volume companies in the lead feed, where each event costs a scoring call."""
    return find_frequent_lead_companies(read_table(spark, folder, "lead_events"))
