"""Schema definitions for every table that the library reads."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()
SCORE = DecimalType(5, 2)

# The contact properties that the CRM sends with each lead.
LEAD_PROPERTIES = (
    "email",
    "firstname",
    "lastname",
    "company",
    "industry",
    "numemployees",
    "lifecyclestage",
    "hs_object_source",
)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _build_commented_schema(*columns: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type, metadata={"comment": comment})
            for name, data_type, comment in columns
        ]
    )


def _build_export_schema(schema: StructType) -> StructType:
    """Build the spreadsheet export schema: a row number, numeric ids, and all other columns as strings."""
    return _build_schema(
        row_id=ID,
        **{field.name: ID if field.dataType == ID else TEXT for field in schema}
    )


ACCOUNTS = _build_commented_schema(
    ("lead_id", ID, "Generated account id"),
    ("company_name", TEXT, "Company name as entered; not unique"),
    ("industry", TEXT, "Industry as entered"),
    (
        "employee_count",
        IntegerType(),
        "Headcount, or the lower end of the stated range",
    ),
    ("icp_score", SCORE, "Fit with the ideal customer profile, 0 to 100"),
    ("bdr_ai_snippet", TEXT, "Opening lines for the first outreach; optional"),
    ("created_at", TIMESTAMP, "When the account entered the warehouse"),
)

DEALS = _build_commented_schema(
    ("deal_id", ID, "Generated deal id"),
    ("account_id", ID, "The lead_id of the buying account"),
    ("deal_stage", TEXT, "Current stage of the sale"),
    ("contract_tier", TEXT, "Price tier on offer"),
    ("arr_value", DecimalType(12, 2), "Annual recurring revenue in euros"),
    ("win_probability", DecimalType(4, 3), "The seller's chance of winning, 0 to 1"),
    ("expansion_signal_score", SCORE, "Account health, 0 to 100"),
    ("close_date", DateType(), "Day of the win or loss; empty until then"),
    ("created_at", TIMESTAMP, "When the deal was opened"),
)

PROPERTIES = _build_schema(**dict.fromkeys(LEAD_PROPERTIES, TEXT))

SCHEMAS = {
    "accounts": ACCOUNTS,
    "deals": DEALS,
    "deal_updates": StructType(
        [StructField("update_id", ID), *DEALS, StructField("updated_at", TIMESTAMP)]
    ),
    "account_deletions": _build_schema(lead_id=ID, requested_at=TIMESTAMP),
    "account_imports": _build_export_schema(ACCOUNTS),
    "deal_imports": _build_export_schema(DEALS),
    "crm_contacts": _build_schema(
        contact_id=ID,
        email=TEXT,
        company=TEXT,
        icp_score=TEXT,
        bdr_outreach_hook=TEXT,
        lead_routing=TEXT,
    ),
    "lead_events": _build_schema(
        event_id=ID,
        contact_id=ID,
        properties=PROPERTIES,
        occurred_at=TIMESTAMP,
        polled_at=TIMESTAMP,
    ),
    "lead_payloads": _build_schema(payload_id=ID, received_at=TIMESTAMP, body=TEXT),
    "score_responses": _build_schema(
        response_id=ID,
        event_id=ID,
        model_name=TEXT,
        content=ArrayType(_build_schema(type=TEXT, text=TEXT)),
        responded_at=TIMESTAMP,
    ),
    "hook_templates": _build_schema(template_id=ID, template_text=TEXT),
}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Apply the declared column order, types and comments of ``table`` to ``df``, dropping extra columns."""
    return df.select(*SCHEMAS[table].names).to(SCHEMAS[table])
