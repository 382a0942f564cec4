"""End-to-end lead flow: score, validate, route, log, insert and write back."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.dates import DateOrDatetime, timestamp_literal
from dealflow.leads.outcomes import OUTCOME_SCHEMA, decide_leads, is_accepted
from dealflow.leads.records import DEFAULT_RUN_TIME, get_staging_log_table
from dealflow.leads.scoring import (
    ScoringJournal,
    ModelScorer,
    SavedResponseScorer,
    Scorer,
    checksum_model,
)
from dealflow.leads.writeback import (
    ContactStore,
    contact_updates,
    get_contact_updates_table,
)
from dealflow.session import run_concurrently
from dealflow.sources import files
from dealflow.sources.accounts import AccountStore
from dealflow.sources.incremental import BatchTable
from dealflow.sources.payloads import to_lead_events, parse_lead_payloads
from dealflow.sources.scratch import Workspace, create_temp_folder
from dealflow.sources.tables import publish_tables, read_tables

_JOURNAL_SCHEMA = f"{OUTCOME_SCHEMA}, run_time timestamp"
_REJECTED_SCHEMA = (
    "event_id bigint, contact_id bigint, status string, company_name string, industry string, "
    "employee_range string, response_text string, run_time timestamp"
)
_ACCEPTED_SCHEMA = (
    "event_id bigint, contact_id bigint, status string, company_name string, industry string, "
    "employee_range string, employee_count int, icp_score decimal(5,2), bdr_ai_snippet string, "
    "lead_routing string, lead_id bigint, run_time timestamp"
)


class LeadFlow:
    """The lead processing pipeline and its output tables in one ``target`` folder.

    The scorer's responses for a batch of new leads are first written to a journal. Every other table is
    populated from that journal batch exactly once. Across interruptions and reruns, a journalled lead is
    never rescored, all outputs reflect the same response, and its account id stays stable.

    New accounts are inserted into ``warehouse`` (``target`` by default) and are immediately visible to reports.
    """

    def __init__(
        self, spark: SparkSession, target: str, warehouse: str | None = None
    ) -> None:
        self._spark, self._target = spark, target
        self._journal = ScoringJournal(spark, f"{target}/journal", _JOURNAL_SCHEMA)
        self.rejected = BatchTable(
            spark, f"{target}/rejected_leads.parquet", _REJECTED_SCHEMA
        )
        self.accepted = BatchTable(
            spark, f"{target}/accepted_leads.parquet", _ACCEPTED_SCHEMA
        )
        self.log = get_staging_log_table(spark, target)
        self.accounts = AccountStore(spark, warehouse or target)
        self.updates = get_contact_updates_table(spark, target)
        self.contacts = ContactStore(spark, target)

    def take_in(
        self,
        accounts: DataFrame | None,
        contacts: DataFrame,
        for_batch: DataFrame | None = None,
    ) -> None:
        """Ingest the accounts and contacts added externally since the last run.

        Pass ``None`` for ``accounts`` when other writers update the warehouse directly. If ``for_batch`` is a batch
        of events, only the contacts it references and the accounts above the highest id are considered.
        """
        if accounts is not None and for_batch is not None:
            accounts = accounts.where(
                F.col("lead_id") > self.accounts.highest_id(self._last_id())
            )
        if accounts is not None:
            self.accounts.take_in(accounts)
        self.contacts.take_in(contacts, named_by=for_batch)

    def process(
        self, events: DataFrame, scorer: Scorer, run_time: DateOrDatetime
    ) -> None:
        """Run every step for the events not yet processed in this target."""
        self._deliver_pending()
        self._journal.record(
            events,
            scorer,
            lambda df: decide_leads(df).withColumn(
                "run_time", timestamp_literal(run_time)
            ),
        )
        self._deliver_pending()

    def outcomes(self) -> DataFrame:
        """Read the stored outcomes, with one row per processed event, accepted or rejected."""
        combined = self.accepted.read().unionByName(
            self.rejected.read(), allowMissingColumns=True
        )
        return combined.drop("employee_range", "response_text", "run_time")

    def _deliver_pending(self) -> None:
        # The write-back runs last and merges one batch per journal batch, so its batch count acts as the checkpoint.
        for batch_id in range(
            self.contacts.merged_batches() + 1, self._journal.batches.last_batch() + 1
        ):
            self._deliver(batch_id)

    def _deliver(self, batch_id: int) -> None:
        def write_tables(outputs: dict[BatchTable, DataFrame]) -> None:
            run_concurrently(
                self._spark,
                lambda table: table.write_once(batch_id, lambda: outputs[table]),
                outputs,
            )

        outcomes = self._journal.batches.read_batch(batch_id)
        leads = (
            outcomes.where(is_accepted())
            .drop("response_text")
            .withColumn("created_at", F.col("run_time"))
        )
        log_entries = leads.withColumnRenamed("run_time", "logged_at")
        write_tables(
            {self.rejected: outcomes.where(~is_accepted()), self.log: log_entries}
        )
        accepted = self.accounts.insert(
            leads, f"{self._identity()}-{batch_id}", self._last_id()
        )
        write_tables({self.accepted: accepted, self.updates: contact_updates(accepted)})
        self.contacts.merge(self.updates.read_batch(batch_id))

    def _last_id(self) -> int | None:
        """Return the last id assigned by this flow. It is never reused, even if its account has been deleted."""
        newest_first = (
            self.accepted.read_batch(batch_id)
            for batch_id in range(self.accepted.last_batch(), 0, -1)
        )
        max_ids = (df.agg(F.max("lead_id")).first()[0] for df in newest_first)
        return next((max_id for max_id in max_ids if max_id is not None), None)

    def _identity(self) -> int:
        """Get or create the random id that distinguishes this flow's inserts from others in the same warehouse."""
        if not files.list_partition_numbers(self._spark, self._target, "_flow"):
            files.make_folder(self._spark, f"{self._target}/_flow={uuid.uuid4().int}")
        return files.list_partition_numbers(self._spark, self._target, "_flow")[0]


def enrich_leads(
    events: DataFrame,
    accounts: DataFrame | None,
    contacts: DataFrame,
    target: str,
    scorer: Scorer,
    run_time: DateOrDatetime,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the :class:`LeadFlow` once over ``events``, and return the outcome of every event in ``target``."""
    flow = LeadFlow(events.sparkSession, target, warehouse)
    flow.take_in(accounts, contacts)
    flow.process(events, scorer, run_time)
    return flow.outcomes()


def enrich_lead_payloads(
    payloads: DataFrame,
    warehouse: str,
    target: str,
    scorer: Scorer,
    run_time: DateOrDatetime,
) -> DataFrame:
    """Run the :class:`LeadFlow` over raw JSON payloads, and return the outcome of every payload in ``target``.

    Payload ids serve as event ids, so polled events need a separate ``target``; they may share the warehouse.
    Payloads rejected during parsing or by the flow are written to ``rejected_payloads.parquet`` with their raw body.
    ``updates_crm`` flags the payload used to update its contact.
    """
    spark = payloads.sparkSession
    columns = ("payload_id", "contact_id", "status")
    flow = LeadFlow(spark, target, warehouse)
    rejects = BatchTable(
        spark,
        f"{target}/rejected_payloads.parquet",
        "payload_id bigint, contact_id bigint, status string, body string",
    )
    with Workspace() as workspace:
        parsed = workspace.store(
            parse_lead_payloads(payloads.select("payload_id", "received_at", "body"))
        )
        flow.process(to_lead_events(parsed), scorer, run_time)
        flow_rejects = (
            flow.rejected.read()
            .withColumnRenamed("event_id", "payload_id")
            .select(*columns)
        )
        all_rejects = (
            parsed.where(F.col("status") != "ok").select(*columns).union(flow_rejects)
        )
        new_rejects = all_rejects.join(
            rejects.read().select("payload_id"), "payload_id", "left_anti"
        )
        rejects.append(
            new_rejects.join(payloads.select("payload_id", "body"), "payload_id")
        )

    latest_updates = (
        flow.updates.read()
        .groupBy("contact_id")
        .agg(F.max("event_id").alias("event_id"))
    )
    accepted = flow.accepted.read().join(
        latest_updates.selectExpr("event_id", "true AS updates_crm"), "event_id", "left"
    )
    accepted = accepted.withColumnRenamed("event_id", "payload_id").drop(
        "employee_range", "run_time"
    )
    return accepted.unionByName(
        rejects.read().drop("body"), allowMissingColumns=True
    ).fillna({"updates_crm": False})


def query_enrich_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full flow with saved responses in place of the model, and return every lead's outcome."""
    *tables, responses = read_tables(
        spark, folder, "lead_events", "accounts", "crm_contacts", "score_responses"
    )
    return enrich_leads(
        *tables,
        create_temp_folder(spark),
        SavedResponseScorer(responses),
        DEFAULT_RUN_TIME,
    )


def query_enrich_lead_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full flow with the stub model as the scorer, and return every raw payload's outcome."""
    payloads, accounts = read_tables(spark, folder, "lead_payloads", "accounts")
    warehouse = create_temp_folder(spark)
    target = create_temp_folder(spark)
    publish_tables(spark, warehouse, {"accounts": accounts})
    return enrich_lead_payloads(
        payloads, warehouse, target, ModelScorer(checksum_model), DEFAULT_RUN_TIME
    )
