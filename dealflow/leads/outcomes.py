"""Validation of scored leads before they are loaded into the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.columns import evaluate_once
from dealflow.leads.events import deduplicate_leads, parse_headcount
from dealflow.leads.responses import parse_response_text
from dealflow.leads.scoring import SavedResponseScorer, Scorer
from dealflow.quality.rules import MAX_LENGTHS
from dealflow.sources.tables import read_tables

ACCEPTED = "accepted"

OUTCOME_SCHEMA = (
    "event_id bigint, contact_id bigint, status string, company_name string, industry string, "
    "employee_range string, response_text string, "
    "employee_count int, icp_score decimal(5,2), bdr_ai_snippet string, lead_routing string"
)


def decide_leads(answered: DataFrame) -> DataFrame:
    """Validate a scorer's output and return one outcome per lead, matching ``OUTCOME_SCHEMA``.

    The status is the first match among ``no_response``, ``no_score``, ``score_range``,
    ``bad_employees``, ``too_long`` and ``accepted``. Headcount, score, hook and route are populated only
    for accepted leads. A null company, industry or employee range becomes an empty string.
    """
    response_status = F.col("status")
    too_long = (F.length("company") > MAX_LENGTHS["company_name"]) | (
        F.length("industry") > MAX_LENGTHS["industry"]
    )
    outcome_status = (
        F.when(~F.col("answered"), "no_response")
        .when(response_status == "score_range", "score_range")
        .when(response_status != "ok", "no_score")
        .when(F.col("employee_count").isNull(), "bad_employees")
        .when(too_long, "too_long")
        .otherwise(ACCEPTED)
    )
    outcomes = (
        parse_response_text(answered)
        .withColumn("employee_count", evaluate_once(parse_headcount()))
        .withColumn("status", outcome_status)
        .withColumnsRenamed(
            {
                "company": "company_name",
                "numemployees": "employee_range",
                "bdr_snippet": "bdr_ai_snippet",
            }
        )
    )
    raw_columns = ("company_name", "industry", "employee_range")
    accepted_only_columns = (
        "employee_count",
        "icp_score",
        "bdr_ai_snippet",
        "lead_routing",
    )
    return outcomes.select(
        "event_id",
        "contact_id",
        "status",
        *(F.coalesce(name, F.lit("")).alias(name) for name in raw_columns),
        "response_text",
        *(
            F.when(is_accepted(), F.col(name)).alias(name)
            for name in accepted_only_columns
        ),
    )


def is_accepted() -> Column:
    """Return whether the lead's outcome status is ``accepted``."""
    return F.col("status") == ACCEPTED


def accepted_leads(events: DataFrame, scorer: Scorer) -> DataFrame:
    """Deduplicate, score and validate lead events, returning only the accepted outcomes."""
    return (
        decide_leads(scorer(deduplicate_leads(events)))
        .where(is_accepted())
        .drop("response_text")
    )


def read_accepted_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Return :func:`accepted_leads` for the lead events and saved responses in ``folder``."""
    events, responses = read_tables(spark, folder, "lead_events", "score_responses")
    return accepted_leads(events, SavedResponseScorer(responses))
