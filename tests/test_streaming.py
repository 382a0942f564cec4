"""Micro-batch tests for streaming jobs: late data, replays, failure recovery and checkpoint loss."""

import itertools
import json
import os
import random
import time
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dealflow.catalog import get_query_sql
from dealflow.leads.scoring import ModelScorer, SavedResponseScorer, checksum_model
from dealflow.leads.writeback import ContactStore
from dealflow.plans.lead_flow import LeadFlow
from dealflow.session import temporary_settings
from dealflow.sources.scratch import materialize
from dealflow.streaming import leads, live_views, monitors
from dealflow.streaming.polling import PollingConfig
from tests.support import (
    account,
    make_arrow_table,
    assert_same_rows,
    parse_utc,
    make_deal,
    make_event,
    make_nondeterministic_scorer,
    response,
    rows_of,
    count_rows_read,
    run_sql,
    stop_before,
    table,
    update,
)


class Feed:
    """Source directory for a test file stream.

    Each file's modification time is 30 days earlier than the previous one's, to simulate restored files.
    """

    def __init__(self, parent, name):
        self.name = name
        self.folder = parent / name
        self.numbers = itertools.count()
        self.folder.mkdir()
        self.path = str(self.folder)

    def deliver(self, *rows):
        index = next(self.numbers)
        pq.write_table(
            make_arrow_table(self.name, rows), self.folder / f"{index}.parquet"
        )
        os.utime(
            self.folder / f"{index}.parquet",
            (time.time() - timedelta(days=30 * index).total_seconds(),) * 2,
        )


@pytest.fixture
def lead_feed(tmp_path):
    return Feed(tmp_path, "lead_events")


@pytest.fixture
def update_feed(tmp_path):
    return Feed(tmp_path, "deal_updates")


@pytest.fixture
def run(spark, tmp_path, target):
    """Run a job over all available input and return the input row count of each non-empty micro-batch."""

    def run_job(job, *feeds, checkpoint="checkpoint", **kwargs):
        query = job(
            spark,
            *(feed.path for feed in feeds),
            target,
            str(tmp_path / checkpoint),
            **kwargs,
        )
        assert query.awaitTermination(300)
        return [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        ]

    return run_job


def test_new_leads_stream_respects_max_files_and_checkpoint(
    spark, run, lead_feed, target
):
    ingest = partial(
        run, leads.stream_new_leads, lead_feed, polling=PollingConfig(max_files=1)
    )
    lead_feed.deliver(make_event(1), make_event(2))
    lead_feed.deliver(make_event(2), make_event(3))
    assert ingest() == [2, 2]
    assert ingest() == []
    lead_feed.deliver(
        make_event(1),
        make_event(0) | {"occurred_at": parse_utc("2020-01-01")},
        make_event(1),
    )
    assert ingest() == [3]
    assert rows_of(leads.read_new_leads(spark, target), "event_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_interval_polling_ingests_json_lines(spark, lead_feed, tmp_path, target):
    polling = PollingConfig(interval="100 milliseconds", file_format="json")
    query = leads.stream_new_leads(
        spark, lead_feed.path, target, str(tmp_path / "checkpoint"), polling
    )
    try:
        for event_id in (1, 2):
            staged_file = tmp_path / f"{event_id}.json"
            staged_file.write_text(
                json.dumps(make_event(event_id), default=lambda ts: ts.isoformat())
            )
            staged_file.rename(lead_feed.folder / staged_file.name)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(leads.read_new_leads(spark, target), "event_id", "company") == [
        (1, "Alder"),
        (2, "Alder"),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_streaming_enrichment_matches_batch(spark, awkward_folder):
    streamed = leads.query_stream_enrich_leads(spark, awkward_folder)
    expected = run_sql(awkward_folder, get_query_sql("enrich_leads"))
    assert_same_rows(streamed.drop("lead_id"), expected.drop_columns("lead_id"))
    assert rows_of(streamed, "status", "lead_id") == rows_of(
        expected, "status", "lead_id"
    )


def test_enrichment_is_idempotent_after_partial_write_and_checkpoint_loss(
    spark, run, lead_feed, target
):
    enrich = partial(
        run,
        leads.stream_enrich_leads,
        lead_feed,
        scorer=SavedResponseScorer(
            table(spark, "score_responses", [response(n, n, 80) for n in (1, 2, 3)]),
            per_batch=True,
        ),
        accounts=table(spark, "accounts", [account(10)]),
        contacts=table(spark, "crm_contacts", [{"contact_id": 1}]),
    )
    flow = LeadFlow(spark, target)
    lead_feed.deliver(make_event(2), make_event(3))
    with stop_before("accounts.added"), pytest.raises(StreamingQueryException):
        enrich()
    assert (flow.log.read().count(), flow.accounts.read().count()) == (2, 1)

    lead_feed.deliver(make_event(3), make_event(1))
    for checkpoint in ("checkpoint", "another checkpoint"):
        enrich(checkpoint=checkpoint)
        assert rows_of(flow.outcomes(), "event_id", "lead_id") == [
            (1, 13),
            (2, 11),
            (3, 12),
        ]
        assert (flow.log.read().count(), flow.accounts.read().count()) == (3, 4)
        assert flow.contacts.read().first().bdr_outreach_hook == "Hook 3"


def test_writeback_ignores_stale_and_rejected_events(spark, run, lead_feed, target):
    scorer = SavedResponseScorer(
        table(spark, "score_responses", [response(1, 1, 10), response(2, 2, 90)])
    )
    contacts = table(spark, "crm_contacts", [{"contact_id": 1}])
    for events in ([make_event(2)], [make_event(1), make_event(3)]):
        lead_feed.deliver(*events)
        run(leads.stream_crm_writeback, lead_feed, scorer=scorer, contacts=contacts)
        assert rows_of(ContactStore(spark, target).read(), "icp_score", "updated") == [
            ("90", True)
        ]


def test_writeback_processes_late_file_without_rescoring_replayed_batch(
    spark, run, lead_feed, target
):
    contacts = table(
        spark, "crm_contacts", [{"contact_id": contact_id} for contact_id in range(6)]
    )
    run_writeback = partial(
        run,
        leads.stream_crm_writeback,
        lead_feed,
        scorer=make_nondeterministic_scorer(),
        contacts=contacts,
    )
    lead_feed.deliver(*(make_event(n, n, company=f"No. {n}") for n in range(5)))
    run_writeback()
    rows_before = rows_of(ContactStore(spark, target).read())

    lead_feed.deliver(make_event(5, 5))
    for checkpoint in ("checkpoint", "another checkpoint"):
        run_writeback(checkpoint=checkpoint)
        *unchanged_rows, late_row = rows_of(ContactStore(spark, target).read())
        assert unchanged_rows == rows_before[:5] and late_row[-1]


def test_running_stream_picks_up_new_accounts_and_contacts(
    spark, lead_feed, tmp_path, target
):
    tables = {"accounts": [account(10)], "crm_contacts": []}
    load_accounts, load_contacts = (
        partial(table, spark, name, rows) for name, rows in tables.items()
    )
    paths = (lead_feed.path, target, str(tmp_path / "checkpoint"))
    polling = PollingConfig(interval="100 milliseconds")
    query = leads.stream_enrich_leads(
        spark,
        *paths,
        ModelScorer(checksum_model),
        load_accounts,
        load_contacts,
        polling,
    )
    try:
        tables["accounts"].append(account(50))
        tables["crm_contacts"].append({"contact_id": 7})
        pq.write_table(
            make_arrow_table("lead_events", [make_event(1, 7)]), tmp_path / "1.parquet"
        )
        (tmp_path / "1.parquet").rename(lead_feed.folder / "1.parquet")
        while not any(progress.numInputRows for progress in query.recentProgress):
            query.processAllAvailable()
    finally:
        query.stop()
    flow = LeadFlow(spark, target)
    assert rows_of(flow.accounts.read(), "lead_id") == [(10,), (50,), (51,)]
    assert rows_of(flow.contacts.read(), "contact_id", "updated") == [(7, True)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", ["funnel", "queue", "writeback", "enrich"])
def test_small_batch_is_read_once_and_avoids_full_store_scan(
    spark, run, tmp_path, target, job
):
    stored_row_count = 400_000
    sampled_ids = random.Random(1).sample(range(400_000), 30)
    base_df = spark.range(stored_row_count).selectExpr("id", "sha1(string(id)) AS text")
    deals = base_df.selectExpr(
        "id AS deal_id",
        "bigint(1) AS account_id",
        "'Closed Won' AS deal_stage",
        "'Scale' AS contract_tier",
        "CAST(pmod(hash(id), 9000000) / 100 AS decimal(12,2)) AS arr_value",
        "1 AS win_probability",
        "90 AS expansion_signal_score",
    )
    accounts = materialize(table(spark, "accounts", [account(1)]))
    contacts = base_df.selectExpr("id AS contact_id", "text AS email")
    contacts = contacts.unionByName(
        table(spark, "crm_contacts", []), allowMissingColumns=True
    )
    scoring_kwargs = {"scorer": ModelScorer(checksum_model), "contacts": contacts}
    start_stream, feed_name = {
        "funnel": (
            partial(live_views.stream_stage_funnel, deals=deals),
            "deal_updates",
        ),
        "queue": (
            partial(
                live_views.stream_expansion_queue,
                accounts=lambda: accounts,
                deals=deals,
            ),
            "deal_updates",
        ),
        "writeback": (
            partial(leads.stream_crm_writeback, **scoring_kwargs),
            "lead_events",
        ),
        "enrich": (
            partial(leads.stream_enrich_leads, accounts=accounts, **scoring_kwargs),
            "lead_events",
        ),
    }[job]
    feed = Feed(tmp_path, feed_name)
    rows_read_per_batch = []
    feed.deliver(
        *(
            update(n, n, day=3) if feed_name == "deal_updates" else make_event(n, n)
            for n in sampled_ids
        )
    )

    class InstrumentedPollingConfig(PollingConfig):
        def for_each_batch(self, stream, action, checkpoint):
            def record_rows_read(batch_df):
                rows_read_per_batch.append(
                    count_rows_read(spark, tmp_path, lambda: action(batch_df))
                )

            return super().for_each_batch(stream, record_rows_read, checkpoint)

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert run(
            start_stream, feed, polling=InstrumentedPollingConfig(partitions=4)
        ) == [30]
    assert 0 < rows_read_per_batch[0] < 0.02 * stored_row_count


def test_lead_volume_counts_late_event_in_its_event_time_window(
    spark, run, lead_feed, target
):
    late_event = make_event(2) | {
        "polled_at": make_event(2)["occurred_at"] + timedelta(days=300)
    }
    for events, expected in [
        ([make_event(1)], (1, 0, 3600.0)),
        ([make_event(1), late_event], (2, 1, 300 * 86400.0)),
    ]:
        lead_feed.deliver(*events)
        run(monitors.stream_lead_volume, lead_feed)
        assert rows_of(monitors.lead_volume_table(spark, target).read()) == [
            (parse_utc("2026-07-03"), None, *expected)
        ]


def test_late_responses_update_scoring_deadline_status(
    spark, run, lead_feed, tmp_path, target
):
    response_feed = Feed(tmp_path, "score_responses")
    lead_feed.deliver(make_event(1))
    late_response = response(2, 1, 80) | {"responded_at": parse_utc("2026-07-03T02:01")}
    for score_response, status in [
        (response(1, 99, 80), "unanswered"),
        (late_response, "late"),
        (response(3, 1, None), "on_time"),
    ]:
        response_feed.deliver(score_response)
        run(monitors.stream_scoring_deadline, lead_feed, response_feed)
        assert rows_of(
            monitors.scoring_deadline_table(spark, target).read(), "event_id", "status"
        ) == [(1, status)]


def test_funnel_applies_stage_change_exactly_once(spark, run, update_feed, target):
    deals = table(spark, "deals", [make_deal(1, deal_stage="Proposal"), make_deal(2)])
    run_funnel = partial(run, live_views.stream_stage_funnel, update_feed, deals=deals)
    funnel = live_views.LiveFunnel(spark, target)

    update_feed.deliver(update(1, 1, day=9, arr_value=10))
    with stop_before("published/batch=1"), pytest.raises(StreamingQueryException):
        run_funnel()
    assert rows_of(funnel.read(), "deal_stage", "deal_count") == [
        ("Closed Won", 1),
        ("Proposal", 1),
    ]

    update_feed.deliver(
        update(2, 1, day=8, deal_stage="Negotiation"), update(3, 3, day=1, arr_value=5)
    )
    for checkpoint in ("checkpoint", "another checkpoint"):
        run_funnel(checkpoint=checkpoint)
        assert rows_of(funnel.read()) == [
            ("Growth", "Closed Won", 3, Decimal(30015), Decimal(30015))
        ]


def test_expansion_queue_refills_when_deal_drops_in_rank(
    spark, run, update_feed, target
):
    accounts = table(spark, "accounts", [account(1)])
    deals = table(
        spark,
        "deals",
        [make_deal(deal_id, arr_value=1000 * deal_id) for deal_id in (1, 2, 3)],
    )
    for deal_update, expected_deal_ids in [
        (update(1, 1, day=9, expansion_signal_score=80), [2, 3]),
        (update(2, 1, day=8, arr_value=0), [2, 3]),
        (update(3, 4, day=1, arr_value=500), [4, 2]),
        (update(4, 2, day=1, arr_value=0), [2, 4]),
    ]:
        update_feed.deliver(deal_update)
        run(
            live_views.stream_expansion_queue,
            update_feed,
            accounts=lambda: accounts,
            deals=deals,
            length=2,
        )
        published = live_views.LiveQueue(spark, target).read()
        assert rows_of(published, "expansion_rank", "deal_id") == list(
            enumerate(expected_deal_ids, 1)
        )
