"""Streaming jobs that run the lead flow on each micro-batch of newly polled contacts."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dealflow.leads.events import deduplicate_leads
from dealflow.leads.outcomes import OUTCOME_SCHEMA, decide_leads, is_accepted
from dealflow.leads.scoring import ScoringJournal, SavedResponseScorer, Scorer
from dealflow.leads.writeback import ContactStore, contact_updates
from dealflow.plans.lead_flow import LeadFlow
from dealflow.sources.schemas import PROPERTIES, SCHEMAS
from dealflow.sources.tables import read_tables
from dealflow.streaming.polling import UNTIL_CAUGHT_UP, PollingConfig
from dealflow.streaming.replay import replay_in_batches

# A static DataFrame ingested at job startup, or a loader function called at startup and again for each batch.
DataFrameSource = DataFrame | Callable[[], DataFrame]

_FLAT_LEADS_SCHEMA = StructType(
    [*SCHEMAS["lead_events"][:2], *PROPERTIES, *SCHEMAS["lead_events"][3:]]
)
_UTC_NOW = partial(datetime.now, UTC)


def stream_new_leads(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    polling: PollingConfig = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Write each polled event exactly once to a flat Parquet table, deduplicating by id in Spark's state store."""
    leads = deduplicate_leads(polling.read(spark, "lead_events", source))
    return polling.start(
        spark, leads.writeStream.format("parquet").option("path", target), checkpoint
    )


def read_new_leads(spark: SparkSession, target: str) -> DataFrame:
    """Read the leads committed by :func:`stream_new_leads`."""
    return spark.read.schema(_FLAT_LEADS_SCHEMA).parquet(target)


def stream_enrich_leads(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    scorer: Scorer,
    accounts: DataFrameSource | None,
    contacts: DataFrameSource,
    polling: PollingConfig = UNTIL_CAUGHT_UP,
    clock: Callable[[], datetime] = _UTC_NOW,
    warehouse: str | None = None,
) -> StreamingQuery:
    """Process each batch with the :class:`LeadFlow` in ``target``, also ingesting new accounts and contacts."""
    flow = LeadFlow(spark, target, warehouse)
    flow.take_in(_resolve_table(accounts), _resolve_table(contacts))

    def process_batch(events: DataFrame) -> None:
        if callable(accounts) or callable(contacts):
            flow.take_in(
                _resolve_table(accounts), _resolve_table(contacts), for_batch=events
            )
        flow.process(events, scorer, clock())

    return polling.for_each_batch(
        polling.read(spark, "lead_events", source), process_batch, checkpoint
    )


def stream_crm_writeback(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    scorer: Scorer,
    contacts: DataFrameSource,
    polling: PollingConfig = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Merge each batch's decisions into the :class:`ContactStore` in ``target``.

    Scoring results are journaled first, so a replayed event isn't rescored, even if its score would now differ.
    """
    contact_store = ContactStore(spark, target)
    journal = ScoringJournal(spark, f"{target}/journal", OUTCOME_SCHEMA)
    contact_store.take_in(_resolve_table(contacts))

    def process_batch(events: DataFrame) -> None:
        if callable(contacts):
            contact_store.take_in(contacts(), named_by=events)
        journal.record(events, scorer, decide_leads)
        for batch_id in range(
            contact_store.merged_batches() + 1, journal.batches.last_batch() + 1
        ):
            contact_store.merge(
                contact_updates(
                    journal.batches.read_batch(batch_id).where(is_accepted())
                )
            )

    return polling.for_each_batch(
        polling.read(spark, "lead_events", source), process_batch, checkpoint
    )


def _resolve_table(table: DataFrameSource | None) -> DataFrame | None:
    return table() if callable(table) else table


def query_stream_new_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed in several batches, with restarts, and return the flattened leads table."""
    return read_new_leads(
        spark,
        replay_in_batches(stream_new_leads, read_tables(spark, folder, "lead_events")),
    )


def query_stream_enrich_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed through the lead flow in several batches, with restarts, and return each lead's outcome."""
    events, responses, accounts, contacts = read_tables(
        spark, folder, "lead_events", "score_responses", "accounts", "crm_contacts"
    )
    scorer = SavedResponseScorer(responses, per_batch=True)
    target = replay_in_batches(
        stream_enrich_leads,
        [events],
        scorer=scorer,
        accounts=accounts,
        contacts=contacts,
    )
    return LeadFlow(spark, target).outcomes()


def query_stream_crm_writeback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CRM contacts after merging the feed's decisions batch by batch."""
    events, responses, contacts = read_tables(
        spark, folder, "lead_events", "score_responses", "crm_contacts"
    )
    target = replay_in_batches(
        stream_crm_writeback,
        [events],
        scorer=SavedResponseScorer(responses, per_batch=True),
        contacts=contacts,
    )
    return ContactStore(spark, target).read()
