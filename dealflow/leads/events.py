"""Lead events from polled CRM contacts. The feed may replay events; duplicates have the same ``event_id``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.brackets import company_size_bracket
from dealflow.functions.columns import ColumnOrName
from dealflow.functions.parsing import parse_digits
from dealflow.operators.latest import deduplicate_within_batches
from dealflow.sources.tables import read_table

# Headcount used when a lead doesn't provide one.
DEFAULT_HEADCOUNT = 50


def deduplicate_leads(events: DataFrame, *columns: str) -> DataFrame:
    """Flatten batch or streaming events and deduplicate by ``event_id``, optionally selecting ``columns``."""
    leads = events.select(
        "event_id", "contact_id", "properties.*", "occurred_at", "polled_at"
    )
    if columns:
        leads = leads.select("event_id", *columns)
    return (
        deduplicate_within_batches(leads, "event_id") if leads.isStreaming else leads
    ).dropDuplicates(["event_id"])


def parse_headcount(employee_range: ColumnOrName = "numemployees") -> Column:
    """Parse the lower bound of a range such as "100-500" or "1000+".

    Returns ``DEFAULT_HEADCOUNT`` if the bound is missing, and null if it is not a positive integer.
    """
    lower_bound = _extract_lower_bound(employee_range)
    return F.when(lower_bound == "", DEFAULT_HEADCOUNT).otherwise(
        F.nullifzero(parse_digits(lower_bound, "int"))
    )


def normalize_employee_ranges(events: DataFrame) -> DataFrame:
    """Return each lead's raw employee range, parsed headcount and company size bracket."""
    headcounts = deduplicate_leads(events).select(
        "event_id",
        F.col("numemployees").alias("employee_range"),
        parse_headcount().alias("employee_count"),
        (_extract_lower_bound("numemployees") == "").alias("defaulted"),
    )
    return headcounts.withColumn("company_size_bracket", company_size_bracket())


def _extract_lower_bound(employee_range: ColumnOrName) -> Column:
    before_dash = F.substring_index(F.coalesce(employee_range, F.lit("")), "-", 1)
    return F.trim(F.replace(before_dash, F.lit("+")))


def query_normalize_employee_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each lead's CRM employee range to a headcount and company size bracket."""
    return normalize_employee_ranges(read_table(spark, folder, "lead_events"))
