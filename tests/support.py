"""Helpers for building test tables and comparing results."""

import json
import math
import os
import random
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dealflow.leads.scoring import ModelScorer
from dealflow.operators import joins
from dealflow.session import temporary_settings
from dealflow.sources import files
from dealflow.sources.schemas import SCHEMAS


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_utc(text: str) -> datetime:
    """Parse a timezone-naive ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def account(lead_id: int, **changes) -> dict:
    defaults = {
        "company_name": f"Company {lead_id}",
        "industry": "Freight",
        "employee_count": 100,
        "icp_score": 80,
    }
    return {
        "lead_id": lead_id,
        **defaults,
        "created_at": parse_utc("2025-01-01"),
        **changes,
    }


def make_deal(deal_id: int, account_id: int = 1, **changes) -> dict:
    defaults = {
        "deal_stage": "Closed Won",
        "contract_tier": "Growth",
        "arr_value": 30_000,
        "win_probability": 1,
        "expansion_signal_score": 90,
        "created_at": parse_utc("2026-01-01"),
    }
    return {"deal_id": deal_id, "account_id": account_id, **defaults, **changes}


def update(update_id: int, deal_id: int, day: int, **changes) -> dict:
    """Build a deal update record dated on the given day of July 2026."""
    return {
        "update_id": update_id,
        **make_deal(deal_id, **changes),
        "updated_at": parse_utc(f"2026-07-{day:02}"),
    }


def make_event(event_id: int, contact_id: int = 1, **properties) -> dict:
    return {
        "event_id": event_id,
        "contact_id": contact_id,
        "properties": {
            "company": "Alder",
            "industry": "Freight",
            "numemployees": "100-500",
            **properties,
        },
        "occurred_at": parse_utc("2026-07-03T01:00"),
        "polled_at": parse_utc("2026-07-03T02:00"),
    }


def response(
    response_id: int, event_id: int, text_or_score: str | float | None
) -> dict:
    """Build a synthetic model response record holding the given text, or valid JSON with the given score."""
    is_score = isinstance(text_or_score, int | float)
    text = (
        f'{{"icp_score": {text_or_score}, "bdr_snippet": "Hook {response_id}"}}'
        if is_score
        else text_or_score
    )
    return {
        "response_id": response_id,
        "event_id": event_id,
        "model_name": "rater",
        "content": [{"type": "text", "text": text}],
        "responded_at": parse_utc("2026-07-03T02:00:30"),
    }


def make_nondeterministic_scorer() -> ModelScorer:
    """Create a scorer that returns random scores, so outputs are consistent only if they share one model call."""
    return ModelScorer(
        lambda requests: requests.map(
            lambda _: f'{{"icp_score": {random.randrange(100)}}}'
        )
    )


def count_rows_read(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the input rows read by all tasks during ``action``, using a Spark event log written to ``log_dir``."""
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named schema. Missing columns are null, and numbers are cast to decimal as needed."""
    schema = to_arrow_schema(SCHEMAS[name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    typed_rows = [
        {
            key: Decimal(str(value)) if key in decimal_columns else value
            for key, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_test_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every table in ``SCHEMAS`` to ``folder`` as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


@contextmanager
def like_large_tables(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small inputs: disable broadcast joins and partition coalescing, and salt keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with mock.patch.multiple(
        joins, SAMPLE_FRACTION=1.0, HOT_KEY_ROWS=5
    ), temporary_settings(spark, settings):
        yield


def use_non_utc_time_zone(spark: SparkSession) -> AbstractContextManager:
    return temporary_settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"})


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_before(path_part: str) -> Iterator[None]:
    """Simulate a crash between writing and committing a directory whose path contains ``path_part``."""
    original_move = files.move

    def move_or_crash(spark: SparkSession, source: str, destination: str) -> None:
        if path_part in destination:
            raise SimulatedCrash(destination)
        original_move(spark, source, destination)

    with mock.patch.object(files, "move", move_or_crash):
        yield


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_of(
    result: DataFrame | pa.Table, *columns: str, ordered: bool = False
) -> list[tuple]:
    """Collect rows as tuples with timestamps in UTC. Rows are sorted, nulls first, unless ``ordered`` is true."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [
        map(_normalize_value, arrow_table[name].to_pylist())
        for name in columns or arrow_table.column_names
    ]
    rows = list(zip(*column_values, strict=True))
    return rows if ordered else sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a tolerance; other values must match exactly."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(rows_of(actual), rows_of(expected), strict=True):
        assert all(map(_values_equal, got, wanted)), f"{got} != {wanted}"


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Find the connected components of an edge list by brute force."""
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
