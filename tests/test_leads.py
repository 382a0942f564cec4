"""Tests for lead scoring requests, scorers and stored records. All contacts, responses and keys are synthetic."""

import json
import urllib.error
from decimal import Decimal
from functools import partial

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from dealflow.catalog import get_query_sql
from dealflow.leads.hosted import (
    SETTINGS_PREFIX,
    HostedModel,
    get_configured_scorer,
    score_leads_hosted,
)
from dealflow.leads.outcomes import accepted_leads
from dealflow.leads.records import append_accounts, staging_log
from dealflow.leads.requests import (
    DEFAULT_INSTRUCTIONS,
    query_build_scoring_requests,
    request_body,
)
from dealflow.leads.scoring import (
    ModelScorer,
    SavedResponseScorer,
    checksum_model,
    score_leads,
)
from dealflow.leads.writeback import (
    write_back_to_crm,
    get_contact_updates_table,
    writeback_audit,
)
from dealflow.session import temporary_settings
from dealflow.sources.tables import read_table
from tests.support import (
    account,
    assert_same_rows,
    parse_utc,
    make_event,
    response,
    rows_of,
    run_sql,
    table,
)

URL = "https://scoring.example/messages"


def events(spark, *event_ids):
    return table(
        spark,
        "lead_events",
        [make_event(event_id, company=f"No. {event_id}") for event_id in event_ids],
    )


@pytest.fixture
def accepted(spark):
    """Return two accepted lead events for contact 1."""
    responses_df = table(
        spark, "score_responses", [response(1, 1, 100), response(2, 2, 49.5)]
    )
    return accepted_leads(events(spark, 1, 2), SavedResponseScorer(responses_df))


def test_requests_contain_four_fields_and_no_pii(spark, awkward_folder):
    columns = (
        "event_id",
        "contact_id",
        "company",
        "industry",
        "numemployees",
        "hs_object_source",
    )
    expected = []
    for event_id, contact_id, *values in rows_of(
        run_sql(awkward_folder, get_query_sql("lead_rows")), *columns
    ):
        message = "Company: {} | Industry: {} | Employees: {} | Source: {}".format(
            *(text or "" for text in values)
        )
        body = {
            "max_tokens": 300,
            "system": DEFAULT_INSTRUCTIONS,
            "messages": [{"role": "user", "content": message}],
        }
        expected.append((event_id, contact_id, message, body))
    requests = rows_of(query_build_scoring_requests(spark, awkward_folder))
    assert [(*row[:3], json.loads(row[3])) for row in requests] == expected


def test_saved_responses_are_reused(spark, target):
    first_run = rows_of(
        score_leads(events(spark, 1, 3), ModelScorer(checksum_model), target)
    )
    second_scorer = ModelScorer(lambda requests: requests.map(lambda _: "later"))
    second_run = rows_of(score_leads(events(spark, 1, 2, 3), second_scorer, target))
    assert second_run == [
        first_run[0],
        (2, "later", "bad_json", None, None, None),
        first_run[1],
    ]


def test_concurrency_is_limited(spark, target):
    scorer = ModelScorer(
        lambda requests: requests.map(lambda _: str(TaskContext.get().partitionId())), 3
    )
    assert set(
        rows_of(score_leads(events(spark, *range(60)), scorer, target), "response_text")
    ) == set(zip("012"))


def test_scorer_error_fails_run_and_persists_nothing(spark, target):
    def failing_model(_requests):
        raise ConnectionError("model down")

    with pytest.raises(PythonException, match="model down"):
        score_leads(events(spark, 1), ModelScorer(failing_model), target)
    assert (
        score_leads(events(spark, 1), ModelScorer(checksum_model), target).count() == 1
    )


def test_partial_failure_preserves_committed_responses(spark, target):
    def reject_one_lead(_url, body, _headers, _timeout):
        if "No. 17 " in body:
            raise urllib.error.HTTPError(URL, 400, "refused", None, None)
        return json.dumps({"content": [{"text": "first run"}]})

    leads_df = events(spark, *range(1, 21))
    with pytest.raises(PythonException, match="refused"):
        score_leads(
            leads_df,
            ModelScorer(HostedModel(URL, post=reject_one_lead), leads_per_commit=5),
            target,
        )
    resumed_df = score_leads(
        leads_df,
        ModelScorer(lambda requests: requests.map(lambda _: "second run")),
        target,
    )
    assert rows_of(resumed_df, "event_id", "response_text") == [
        (event_id, "first run" if event_id < 15 else "second run")
        for event_id in range(1, 21)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_requests_are_deduplicated_across_partitions(spark, target):
    calls = spark.sparkContext.accumulator(0)

    def counting_model(requests):
        calls.add(len(requests))
        return requests

    leads_df = table(
        spark, "lead_events", [make_event(i, company=f"No. {i % 3}") for i in range(90)]
    )
    assert (
        score_leads(
            leads_df.repartition(4), ModelScorer(counting_model, 4), target
        ).count()
        == 90
    )
    assert calls.value == 3


class FakeEndpoint:
    """Stub endpoint that raises the given errors in order, then echoes each request body in uppercase."""

    def __init__(self, *errors):
        self.errors, self.calls = list(errors), 0

    def __call__(self, url, body, _headers, _timeout):
        self.calls += 1
        if self.errors:
            error = self.errors.pop(0)
            raise (
                urllib.error.HTTPError(url, error, "", None, None)
                if isinstance(error, int)
                else error
            )
        return json.dumps(
            {"content": [{"type": "text", "text": body.upper()}] if body else []}
        )


def test_hosted_model_retries_and_deduplicates_requests():
    endpoint = FakeEndpoint(429, 503, TimeoutError())
    responses = HostedModel(URL, first_pause_seconds=0, post=endpoint)(
        pd.Series(["a", "b", "a", ""])
    )
    assert responses.tolist() == ["A", "B", "A", None]
    assert endpoint.calls == 6


@pytest.mark.parametrize(("errors", "calls"), [([401], 1), ([500] * 5, 3)])
def test_hosted_model_raises_on_non_retryable_error_or_exhausted_retries(errors, calls):
    endpoint = FakeEndpoint(*errors)
    with pytest.raises(urllib.error.HTTPError):
        HostedModel(URL, attempts=3, first_pause_seconds=0, post=endpoint)(
            pd.Series(["a"])
        )
    assert endpoint.calls == calls


def test_hosted_scoring_calls_model_only_for_leads_without_valid_response(
    spark, target
):
    def echo(_url, body, headers, _timeout):
        request = json.loads(body)
        snippet = f"{headers['key']} {request['model']} {request['messages'][0]['content'][:14]}"
        return json.dumps(
            {
                "content": [
                    {"text": json.dumps({"icp_score": 60, "bdr_snippet": snippet})}
                ]
            }
        )

    scorer = ModelScorer(
        HostedModel(URL, {"key": "k"}, post=echo),
        2,
        partial(request_body, model_name="m"),
    )
    saved_df = table(
        spark, "score_responses", [response(1, 1, 80), response(2, 2, "No idea.")]
    )
    score = partial(
        score_leads_hosted, events(spark, 1, 2, 3, 3), saved_df, target=target
    )
    columns = ("event_id", "answer_source", "lead_routing", "bdr_snippet")

    saved_row = (1, "saved", "BDR_PRIORITY", "Hook 1")
    assert rows_of(score(None), *columns) == [
        saved_row,
        (2, "pending", None, None),
        (3, "pending", None, None),
    ]
    assert rows_of(score(scorer), *columns) == [
        saved_row,
        (2, "called", "NURTURE", "k m Company: No. 2"),
        (3, "called", "NURTURE", "k m Company: No. 3"),
    ]


def test_configured_scorer_uses_url_setting_and_redacts_headers(
    spark, tmp_path, target
):
    assert get_configured_scorer(spark) is None
    response_path = tmp_path / "reply.json"
    response_path.write_text(json.dumps({"content": response(1, 1, 77)["content"]}))
    settings = {
        f"{SETTINGS_PREFIX}.url": response_path.as_uri(),
        f"{SETTINGS_PREFIX}.secretHeaders": '{"key": "hush"}',
    }
    with temporary_settings(spark, settings):
        scorer = get_configured_scorer(spark)
    assert "hush" not in repr(scorer)
    assert rows_of(score_leads(events(spark, 1), scorer, target), "icp_score") == [
        (Decimal(77),)
    ]


def test_staging_log_is_append_only(accepted, target):
    first_run = rows_of(staging_log(accepted, target, parse_utc("2026-10-01")))
    second_run = rows_of(
        staging_log(accepted.where("event_id = 2"), target, parse_utc("2026-10-02"))
    )
    assert second_run == [*first_run, (parse_utc("2026-10-02"), *first_run[1][1:])]


def test_appended_account_ids_increment_from_max_id(spark, accepted, target):
    append = partial(
        append_accounts, table(spark, "accounts", [account(41)]), target=target
    )
    assert rows_of(append(accepted, created_at=parse_utc("2026-10-01"))) == [
        (1, 42),
        (2, 43),
    ]
    assert rows_of(append(accepted.limit(0), created_at=parse_utc("2026-10-02"))) == []
    assert rows_of(
        append(accepted.where("event_id = 2"), created_at=parse_utc("2026-10-03"))
    ) == [(2, 44)]
    assert rows_of(read_table(spark, target, "accounts"), "lead_id", "created_at")[
        -1
    ] == (44, parse_utc("2026-10-03"))


def test_writeback_delivers_updates_is_idempotent_and_clears_audit(
    spark, accepted, target
):
    contacts_df = table(
        spark,
        "crm_contacts",
        [{"contact_id": 1}, {"contact_id": 2, "icp_score": "high"}],
    )
    assert rows_of(writeback_audit(contacts_df, accepted), "problem") == [
        ("never_written",)
    ]

    merged_df = write_back_to_crm(contacts_df, accepted, target)

    properties = {
        "icp_score": "49.5",
        "bdr_outreach_hook": "Hook 2",
        "lead_routing": "DISQUALIFY",
    }
    assert rows_of(get_contact_updates_table(spark, target).read()) == [
        (1, 2, properties)
    ]
    assert writeback_audit(merged_df, accepted).isEmpty()
    assert_same_rows(
        write_back_to_crm(read_table(spark, target, "crm_contacts"), accepted, target),
        merged_df,
    )
