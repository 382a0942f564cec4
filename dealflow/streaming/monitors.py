"""Streaming metrics for the lead pipeline. Aggregates are held in Spark state, and each batch upserts changed rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealflow.functions.dates import MICROS_PER_SECOND, micros_between
from dealflow.leads.events import deduplicate_leads
from dealflow.sources.incremental import UpsertTable
from dealflow.sources.tables import read_tables
from dealflow.streaming.polling import UNTIL_CAUGHT_UP, PollingConfig
from dealflow.streaming.replay import replay_in_batches

# The CRM polling interval, and how soon after the poll a lead should be scored.
POLL_PERIOD = timedelta(hours=2)
SCORING_DEADLINE = timedelta(minutes=1)


def lead_volume_table(spark: SparkSession, target: str) -> UpsertTable:
    """Return the metrics table maintained by :func:`stream_lead_volume`."""
    schema = "window_start timestamp, lead_source string, leads bigint, delayed_leads bigint, max_delay_seconds double"
    return UpsertTable(spark, target, schema, ["window_start", "lead_source"])


def stream_lead_volume(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    period: timedelta = POLL_PERIOD,
    polling: PollingConfig = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Count leads per source in event-time windows of length ``period``.

    A lead counts as delayed if it was polled more than ``period`` after it occurred.
    """
    events_df = polling.read(spark, "lead_events", source).where(
        F.col("occurred_at").isNotNull()
    )
    delay = micros_between("occurred_at", "polled_at") / MICROS_PER_SECOND
    window = F.window("occurred_at", f"{period.total_seconds()} seconds")
    volume_df = (
        deduplicate_leads(events_df, "hs_object_source", "occurred_at", "polled_at")
        .groupBy(window, F.col("hs_object_source").alias("lead_source"))
        .agg(
            F.count("*").alias("leads"),
            F.count_if(delay > period.total_seconds()).alias("delayed_leads"),
            F.max(delay).alias("max_delay_seconds"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    return polling.for_each_batch(
        volume_df, lead_volume_table(spark, target).upsert, checkpoint
    )


def scoring_deadline_table(spark: SparkSession, target: str) -> UpsertTable:
    """Return the status table maintained by :func:`stream_scoring_deadline`."""
    schema = "event_id bigint, first_response_at timestamp, latency_seconds double, status string"
    return UpsertTable(spark, target, schema, ["event_id"])


def stream_scoring_deadline(
    spark: SparkSession,
    lead_source: str,
    answer_source: str,
    target: str,
    checkpoint: str,
    deadline: timedelta = SCORING_DEADLINE,
    polling: PollingConfig = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Mark each lead ``on_time``, ``late`` or ``unanswered``, updating the status as responses arrive.

    The two streams are unioned and aggregated rather than joined. This stores two timestamps per event,
    needs no watermark to report an unanswered lead, and is independent of arrival order.
    """
    leads_df = polling.read(spark, "lead_events", lead_source).select(
        "event_id", "polled_at"
    )
    responses_df = polling.read(spark, "score_responses", answer_source).select(
        "event_id", "responded_at"
    )
    combined_df = leads_df.unionByName(responses_df, allowMissingColumns=True)
    times_df = combined_df.groupBy("event_id").agg(
        F.min("polled_at").alias("polled_at"),
        F.min("responded_at").alias("first_response_at"),
    )

    latency = micros_between("polled_at", "first_response_at") / MICROS_PER_SECOND
    on_time = latency < deadline.total_seconds()
    status = (
        F.when(latency.isNull(), "unanswered")
        .when(on_time, "on_time")
        .otherwise("late")
    )
    status_df = times_df.where(F.col("polled_at").isNotNull()).withColumns(
        {"latency_seconds": latency, "status": status}
    )
    return polling.for_each_batch(
        status_df, scoring_deadline_table(spark, target).upsert, checkpoint
    )


def query_stream_lead_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all lead events and return lead volume and polling delay per source in two-hour windows."""
    return lead_volume_table(
        spark,
        replay_in_batches(
            stream_lead_volume, read_tables(spark, folder, "lead_events")
        ),
    ).read()


def query_stream_scoring_deadline(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all lead events and score responses and return whether each lead was scored within a minute."""
    source_dfs = read_tables(spark, folder, "lead_events", "score_responses")
    return scoring_deadline_table(
        spark, replay_in_batches(stream_scoring_deadline, source_dfs)
    ).read()
