"""Parse the raw JSON contact payloads pushed by the CRM."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealflow.functions.columns import evaluate_once
from dealflow.functions.parsing import parse_as, parse_digits
from dealflow.operators.json_objects import (
    member_string,
    member_text,
    member_struct,
    with_json_object,
)
from dealflow.sources.schemas import ID, TIMESTAMP, PROPERTIES
from dealflow.sources.tables import read_table

PAYLOAD_SCHEMA = (
    StructType()
    .add("id", ID)
    .add("properties", PROPERTIES)
    .add("occurredAt", TIMESTAMP)
)


def parse_lead_payloads(payloads: DataFrame) -> DataFrame:
    """Replace the ``body`` column with a parse status, the contact id, the lead properties and the event time.

    Invalid payloads are retained. The status is ``malformed`` if the body isn't exactly one JSON object,
    ``no_id`` if its id isn't a digits-only 64-bit integer, and ``ok`` otherwise.
    """
    contact = F.col("_contact")
    parsed = (
        with_json_object(payloads, "body", "_contact", PAYLOAD_SCHEMA.names)
        .withColumn(
            "_properties",
            evaluate_once(member_struct(contact["properties"], PROPERTIES.names)),
        )
        .withColumn("contact_id", parse_digits(member_text(contact["id"]), "bigint"))
    )
    status = (
        F.when(contact.isNull(), "malformed")
        .when(F.col("contact_id").isNull(), "no_id")
        .otherwise("ok")
    )
    return parsed.select(
        *(name for name in payloads.columns if name != "body"),
        status.alias("status"),
        "contact_id",
        *(
            member_text(F.col("_properties")[name]).alias(name)
            for name in PROPERTIES.names
        ),
        parse_as(member_string(contact["occurredAt"]), TIMESTAMP).alias("occurred_at"),
    )


def to_lead_events(parsed: DataFrame) -> DataFrame:
    """Convert valid parsed payloads to lead events, using ``payload_id`` as the event id."""
    return parsed.where(F.col("status") == "ok").select(
        F.col("payload_id").alias("event_id"),
        "contact_id",
        F.struct(*PROPERTIES.names).alias("properties"),
        "occurred_at",
        F.col("received_at").alias("polled_at"),
    )


def read_lead_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Parse a folder of JSON Lines files, one payload per line, recording each payload's source file."""
    lines = spark.read.text(path).select("_metadata.file_path", "value")
    return parse_lead_payloads(lines.toDF("source_file", "body"))


def query_read_lead_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten raw contact JSON into columns, with a status that flags invalid payloads."""
    return parse_lead_payloads(
        read_table(spark, folder, "lead_payloads").select("payload_id", "body")
    )
