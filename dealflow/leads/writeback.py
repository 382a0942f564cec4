"""Write scores, outreach hooks and routing decisions back to CRM contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.leads.outcomes import read_accepted_leads
from dealflow.operators.joins import prefilter_by_keys
from dealflow.operators.latest import latest_per_key
from dealflow.sources.incremental import BatchTable, UpsertTable
from dealflow.sources.schemas import SCHEMAS, conform_to_schema
from dealflow.sources.scratch import create_temp_folder
from dealflow.sources.tables import publish_tables, read_table

WRITEBACK_PROPERTIES = ("icp_score", "bdr_outreach_hook", "lead_routing")
_UPDATE_SCHEMA = (
    "contact_id bigint, event_id bigint, "
    "properties struct<icp_score: string, bdr_outreach_hook: string, lead_routing: string>"
)


def get_contact_updates_table(spark: SparkSession, target: str) -> BatchTable:
    """Return the outbox table in ``target`` that holds :func:`contact_updates` records for import into the CRM."""
    return BatchTable(spark, f"{target}/contact_updates.parquet", _UPDATE_SCHEMA)


def contact_updates(accepted: DataFrame) -> DataFrame:
    """Return the latest routing decision for each contact as ``(contact_id, event_id, properties)``.

    The CRM stores properties as strings, so the score is formatted without trailing decimal zeros: "87", "49.5".
    """
    latest_df = latest_per_key(
        accepted.select(
            "contact_id", "event_id", "icp_score", "bdr_ai_snippet", "lead_routing"
        ),
        ["contact_id"],
        ["event_id"],
    )
    properties = F.struct(
        F.regexp_replace(F.col("icp_score").cast("string"), r"\.?0+\z", "").alias(
            "icp_score"
        ),
        F.col("bdr_ai_snippet").alias("bdr_outreach_hook"),
        "lead_routing",
    )
    return latest_df.select("contact_id", "event_id", properties.alias("properties"))


def apply_updates(contacts: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite the writeback properties of contacts that have an update, and flag them as ``updated``."""
    has_update = F.col("properties").isNotNull()
    merged_cols = {
        name: F.when(has_update, F.col(f"properties.{name}")).otherwise(F.col(name))
        for name in WRITEBACK_PROPERTIES
    }
    joined_df = contacts.join(
        updates.select("contact_id", "properties"), "contact_id", "left"
    )
    return joined_df.withColumns({**merged_cols, "updated": has_update}).drop(
        "properties"
    )


def write_back_to_crm(
    contacts: DataFrame, accepted: DataFrame, target: str
) -> DataFrame:
    """Store the CRM update records, then publish and return the merged contacts. No new contacts are inserted."""
    spark = contacts.sparkSession
    outbox = get_contact_updates_table(spark, target)
    updates = outbox.read_batch(outbox.append(contact_updates(accepted)))
    return publish_tables(
        spark, target, {"crm_contacts": apply_updates(contacts, updates)}
    )[0]


class ContactStore:
    """A merge-on-read copy of the CRM contacts that ingests batches of decisions without reading existing data.

    Decisions are stored alongside the contacts and applied at read time. The highest event id takes precedence,
    so a late or duplicate event never overwrites a newer one. A decision for an unknown contact is retained and
    applied once that contact is loaded.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        base_path = f"{target}/crm_contacts"
        key_cols = ["contact_id"]
        self._contacts = UpsertTable(
            spark, f"{base_path}/contacts", SCHEMAS["crm_contacts"], key_cols
        )
        self._decisions = UpsertTable(
            spark,
            f"{base_path}/decisions",
            _UPDATE_SCHEMA,
            key_cols,
            newest_by="event_id",
        )

    def take_in(self, contacts: DataFrame, named_by: DataFrame | None = None) -> None:
        """Upsert new or changed contacts. After the initial load, ``named_by`` restricts this to its contact ids."""
        contacts = conform_to_schema(contacts, "crm_contacts")
        if not self._contacts.snapshots.batches():
            self._contacts.seed(lambda: contacts)
            return
        if named_by is None:
            changed_df = contacts.subtract(self._contacts.read())
        else:
            ids_df = named_by.select("contact_id").distinct()
            matched_df = prefilter_by_keys(contacts, ids_df, "contact_id").join(
                ids_df, "contact_id", "left_semi"
            )
            changed_df = matched_df.subtract(self._contacts.read_for(ids_df))
        if not changed_df.isEmpty():
            self._contacts.upsert(changed_df)

    def merge(self, updates: DataFrame) -> None:
        """Upsert the output of :func:`contact_updates` as one batch."""
        self._decisions.upsert(updates)

    def merged_batches(self) -> int:
        """Return the number of update batches merged so far."""
        return self._decisions.changes.last_batch()

    def read(self) -> DataFrame:
        """Return all contacts with decisions applied, flagging those that have one as ``updated``."""
        return apply_updates(self._contacts.read(), self._decisions.read())


def writeback_audit(contacts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return contacts whose latest route isn't in the CRM, flagged ``no_contact``, ``never_written`` or ``stale``."""
    expected_df = accepted.groupBy("contact_id").agg(
        F.max_by("lead_routing", "event_id").alias("expected_route")
    )
    stored_df = contacts.select(
        "contact_id",
        F.col("lead_routing").alias("stored_route"),
        F.lit(True).alias("known"),
    )
    problem = (
        F.when(F.col("known").isNull(), "no_contact")
        .when(F.col("stored_route").isNull(), "never_written")
        .when(F.col("stored_route") != F.col("expected_route"), "stale")
    )
    audit_df = expected_df.join(stored_df, "contact_id", "left").withColumn(
        "problem", problem
    )
    return audit_df.where(F.col("problem").isNotNull()).drop("known")


def query_crm_writeback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CRM contacts with their latest score, outreach hook and route merged in."""
    contacts = read_table(spark, folder, "crm_contacts")
    return write_back_to_crm(
        contacts, read_accepted_leads(spark, folder), create_temp_folder(spark)
    )


def query_writeback_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return contacts whose routing decision was never written to the CRM, or whose stored route is stale."""
    return writeback_audit(
        read_table(spark, folder, "crm_contacts"), read_accepted_leads(spark, folder)
    )
