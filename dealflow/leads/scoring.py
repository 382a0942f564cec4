"""Score leads by calling a model or replaying saved responses."""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.leads.events import deduplicate_leads
from dealflow.leads.requests import lead_prompt
from dealflow.leads.responses import parse_response_text, response_text
from dealflow.operators.joins import skew_aware_join, prune_for_join
from dealflow.operators.latest import latest_per_key
from dealflow.sources.incremental import UpsertTable
from dealflow.sources.scratch import Workspace, create_temp_folder
from dealflow.sources.tables import read_table

Model = Callable[[pd.Series], pd.Series]


class Scorer(Protocol):
    """A callable that produces scoring responses for a DataFrame of flattened leads.

    If it has a ``leads_per_commit`` attribute, responses are committed in batches of about that many leads.
    """

    def __call__(self, leads: DataFrame) -> DataFrame:
        """Return one row per lead, with the ``answered`` and ``response_text`` columns added."""


@dataclass(frozen=True)
class SavedResponseScorer:
    """Scores each lead with its latest saved response, never falling back to an earlier one."""

    responses: DataFrame
    # Enable when leads arrive in small batches, so that each batch shuffles only its own responses.
    per_batch: bool = False

    def __call__(self, leads: DataFrame) -> DataFrame:
        responses = (
            prune_for_join(self.responses, leads, "event_id")
            if self.per_batch
            else self.responses
        )
        texts_df = responses.select(
            "event_id", "response_id", response_text().alias("response_text")
        )
        joined_df = leads.join(
            latest_per_key(texts_df, ["event_id"], ["response_id"]), "event_id", "left"
        )
        return joined_df.withColumn("answered", F.col("response_id").isNotNull()).drop(
            "response_id"
        )


@dataclass(frozen=True)
class ModelScorer:
    """Calls ``model`` on the executors, one batch of requests at a time. A model error fails the job.

    Requests are deduplicated, so leads with identical requests share one call.
    """

    model: Model
    # Maximum number of tasks calling the model concurrently; ``None`` leaves parallelism to the cluster.
    max_concurrency: int | None = None
    request: Callable[[], Column] = lead_prompt
    # Commit batch size, which limits the responses lost on failure; ``None`` commits once per run.
    leads_per_commit: int | None = None

    def __call__(self, leads: DataFrame) -> DataFrame:
        model = self.model

        def call_model(requests: pd.Series) -> pd.Series:
            return model(requests)

        lead_requests_df = leads.withColumn("_request", self.request())
        requests = lead_requests_df.select("_request").distinct()
        if self.max_concurrency is not None:
            requests = requests.repartition(self.max_concurrency, "_request")
        # Mark as nondeterministic so the optimizer never duplicates a call, which could return a different response.
        model_udf = F.pandas_udf(call_model, "string").asNondeterministic()
        # Use a sort-merge join, because a broadcast would time out waiting for a slow model.
        responses = requests.withColumn("response_text", model_udf("_request")).hint(
            "merge"
        )
        joined_df = skew_aware_join(
            lead_requests_df, responses, "_request", spread_by="event_id", how="left"
        )
        return joined_df.drop("_request").withColumn("answered", F.lit(True))


def checksum_model(requests: pd.Series) -> pd.Series:
    """Score each request as the sum of its bytes modulo 101. A free, deterministic stub model for dry runs."""
    responses = [
        json.dumps({"icp_score": score, "bdr_snippet": "Hello."})
        for score in range(101)
    ]
    return requests.map(
        lambda request: responses[sum(request.encode()) % len(responses)]
    )


class ScoringJournal:
    """A persistent log of scorer responses, in numbered ``batches``. Recorded events are never rescored.

    Responses are written to storage before anything reads them, because a cached result could be recomputed,
    which would incur further model charges and could return different responses.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._by_event = UpsertTable(spark, path, schema, ["event_id"])
        self.batches = self._by_event.changes

    def record(
        self,
        events: DataFrame,
        scorer: Scorer,
        postprocess: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Score new events and upsert the results, applying ``postprocess`` to them first if given.

        Event id ranges are committed in ascending order. If one fails, the error propagates, earlier ranges
        stay committed, and the next call resumes from there.
        """
        leads = deduplicate_leads(events)
        if self.batches.last_batch():
            leads = leads.join(
                self._by_event.read_for(events).select("event_id"),
                "event_id",
                "left_anti",
            )
        with Workspace() as workspace:
            for batch_df in _split_by_event_id_range(
                workspace.store(leads), getattr(scorer, "leads_per_commit", None)
            ):
                self._by_event.upsert(
                    postprocess(scorer(batch_df)) if postprocess else scorer(batch_df)
                )


def _split_by_event_id_range(
    leads: DataFrame, batch_size: int | None
) -> list[DataFrame]:
    """Split materialized leads into ``event_id`` ranges of about ``batch_size`` rows that cover every lead."""
    row_count = leads.count()
    event_id = F.col("event_id")
    if batch_size is None or row_count <= batch_size:
        return [leads] if row_count else []
    n_ranges = math.ceil(row_count / batch_size)
    quantiles = F.percentile_approx(
        event_id, [i / n_ranges for i in range(1, n_ranges)], 100 * n_ranges
    )
    min_id, split_points = leads.agg(F.min(event_id), quantiles).first()
    lower_bounds = sorted({min_id, *split_points})
    bounded_batches = [
        leads.where((event_id >= start) & (event_id < end))
        for start, end in pairwise(lower_bounds)
    ]
    return [*bounded_batches, leads.where(event_id >= lower_bounds[-1])]


def score_leads(events: DataFrame, scorer: Scorer, target: str) -> DataFrame:
    """Score events missing from the :class:`ScoringJournal` in ``target``, and return all its responses, parsed."""
    journal = ScoringJournal(
        events.sparkSession,
        f"{target}/answers",
        "event_id bigint, response_text string",
    )
    journal.record(events, scorer)
    return parse_response_text(journal.batches.read())


def query_score_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-score all leads with the stub model and route them by score."""
    events = read_table(spark, folder, "lead_events")
    scored_df = score_leads(
        events, ModelScorer(checksum_model), create_temp_folder(spark)
    )
    return scored_df.select("event_id", "response_text", "icp_score", "lead_routing")
