"""Lead scoring with a language model served over HTTP."""

import json
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.leads.events import deduplicate_leads
from dealflow.leads.requests import DEFAULT_INSTRUCTIONS, request_body
from dealflow.leads.responses import parse_response_text
from dealflow.leads.scoring import ModelScorer, SavedResponseScorer, Scorer, score_leads
from dealflow.sources.scratch import materialize, create_temp_folder
from dealflow.sources.tables import read_tables

SETTINGS_PREFIX = "spark.dealflow.scoring"

_RESPONSE_COLUMNS = ("event_id", "status", "icp_score", "bdr_snippet", "lead_routing")


def post_json(url: str, body: str, headers: Mapping[str, str], timeout: float) -> bytes:
    """POST a JSON request and return the response body."""
    request = urllib.request.Request(
        url, body.encode(), {"Content-Type": "application/json"}
    )
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class HostedModel:
    """HTTP client that posts request bodies to ``url`` and returns the text of each response's first content block.

    Rate limits, timeouts, server errors and network errors are retried with exponential backoff and jitter.
    Any other error, or a failure on the final attempt, is raised so that no lead gets a fabricated response.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    calls_per_task: int = 1
    attempts: int = 6
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 60.0
    post: Callable[[str, str, Mapping[str, str], float], bytes] = post_json

    def __call__(self, bodies: pd.Series) -> pd.Series:
        """Return the response text for each request in a batch, deduplicating requests before sending."""
        unique_bodies = bodies.unique()
        with ThreadPoolExecutor(self.calls_per_task) as pool:
            return bodies.map(
                dict(
                    zip(unique_bodies, pool.map(self._ask, unique_bodies), strict=True)
                )
            )

    def _ask(self, body: str) -> str | None:
        blocks = json.loads(self._post_patiently(body)).get("content")
        return blocks[0].get("text") if blocks else None

    def _post_patiently(self, body: str) -> bytes:
        send = partial(self.post, self.url, body, self.headers, self.timeout_seconds)
        for attempt in range(self.attempts - 1):
            try:
                return send()
            except OSError as error:
                if (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code < 500
                    and error.code not in (408, 429)
                ):
                    raise
            time.sleep(self.first_pause_seconds * 2**attempt * random.uniform(0.5, 1.5))
        return send()


def get_configured_scorer(spark: SparkSession) -> Scorer | None:
    """Build a hosted scorer from the ``spark.dealflow.scoring.*`` settings, or return ``None`` if no URL is set."""

    def get_conf(name: str, default: str | None = None) -> str | None:
        return spark.conf.get(f"{SETTINGS_PREFIX}.{name}", default)

    if not get_conf("url"):
        return None
    model = HostedModel(
        get_conf("url"),
        json.loads(get_conf("secretHeaders", "{}")),
        int(get_conf("callsPerTask", "1")),
    )
    build_request = partial(
        request_body, get_conf("instructions", DEFAULT_INSTRUCTIONS), get_conf("model")
    )
    return ModelScorer(
        model,
        int(get_conf("tasks", "8")),
        build_request,
        int(get_conf("leadsPerCommit", "10000")),
    )


def score_leads_hosted(
    events: DataFrame, responses: DataFrame, scorer: Scorer | None, target: str
) -> DataFrame:
    """Return a score and outreach hook per lead, calling the model only for leads with no valid saved response.

    ``answer_source`` is ``saved`` for results from ``responses`` and ``called`` for results from
    ``scorer``. If ``scorer`` is ``None``, no calls are made and leads that need one are marked ``pending``.
    """
    saved_results = parse_response_text(
        SavedResponseScorer(responses)(deduplicate_leads(events))
    ).select(*_RESPONSE_COLUMNS)
    is_valid = F.col("status") == "ok"
    if scorer is None:
        return saved_results.withColumn(
            "answer_source", F.when(is_valid, "saved").otherwise("pending")
        )

    saved_results = materialize(saved_results)
    pending_ids = saved_results.where(~is_valid).select("event_id")
    scored = score_leads(
        events.dropDuplicates(["event_id"]).join(pending_ids, "event_id"),
        scorer,
        target,
    )
    new_results = scored.join(pending_ids, "event_id").select(
        *_RESPONSE_COLUMNS, F.lit("called").alias("answer_source")
    )
    return (
        saved_results.where(is_valid)
        .withColumn("answer_source", F.lit("saved"))
        .unionByName(new_results)
    )


def query_score_leads_hosted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hosted model's score and hook per lead, using only saved responses if no endpoint is configured."""
    events, responses = read_tables(spark, folder, "lead_events", "score_responses")
    return score_leads_hosted(
        events, responses, get_configured_scorer(spark), create_temp_folder(spark)
    )
