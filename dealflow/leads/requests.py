"""Build requests for the scoring model. Requests never include the contact's name or email address."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.leads.events import deduplicate_leads
from dealflow.sources.tables import read_table

DEFAULT_INSTRUCTIONS = (
    "Rate from 0 to 100 how closely this company resembles our ideal customer: a business software vendor "
    "with 50 to 1000 staff whose sales team is struggling. Then write two plain sentences that a sales rep "
    'could open with. Answer with one bare JSON object holding the integer "icp_score" and the string '
    '"bdr_snippet", and nothing else.'
)
MAX_RESPONSE_TOKENS = 300

# The user message template and the lead properties substituted into it.
_PROMPT_TEMPLATE = "Company: %s | Industry: %s | Employees: %s | Source: %s"
_PROMPT_PROPERTIES = ("company", "industry", "numemployees", "hs_object_source")


def lead_prompt() -> Column:
    """Build the one-line prompt for a flattened lead. Values are inserted as is; nulls become empty strings."""
    return F.format_string(
        _PROMPT_TEMPLATE, *(F.coalesce(name, F.lit("")) for name in _PROMPT_PROPERTIES)
    )


def request_body(
    instructions: str = DEFAULT_INSTRUCTIONS, model_name: str | None = None
) -> Column:
    """Build the JSON request body for a flattened lead. ``model`` is omitted if ``model_name`` is ``None``."""
    message = F.struct(F.lit("user").alias("role"), lead_prompt().alias("content"))
    return F.to_json(
        F.struct(
            F.lit(model_name).cast("string").alias("model"),
            F.lit(MAX_RESPONSE_TOKENS).alias("max_tokens"),
            F.lit(instructions).alias("system"),
            F.array(message).alias("messages"),
        ),
        {"ignoreNullFields": "true"},
    )


def build_scoring_requests(
    events: DataFrame,
    instructions: str = DEFAULT_INSTRUCTIONS,
    model_name: str | None = None,
) -> DataFrame:
    """Build one scoring request per distinct event."""
    body = request_body(instructions, model_name).alias("request_json")
    return deduplicate_leads(events).select(
        "event_id", "contact_id", lead_prompt().alias("user_message"), body
    )


def query_build_scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scoring request for every inbound lead."""
    return build_scoring_requests(read_table(spark, folder, "lead_events"))
