"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealflow.llm.tables import CORPUS_SCHEMAS, get_corpus_sql
from tests.support import assert_same_rows, sample_folder

EDGE_CASE_TEXTS = [
    *(None, "", " \t\r\n\v\f", "\n\n"),
    *("one", "ÉCOLE École 🙂 İ", "nul\0byte\x1c\x85 x", " a  b \r\n a  b \r"),
]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_random_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` random space-separated words. Duplicate words are rare."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("ghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def create_dataframe(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add the space-separated ``column_names``, plus a column whose name needs escaping, all set to "mine"."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in [*column_names.split(), "odd.`name`"]),
    )


def assert_columns_preserved(result: pa.Table, column_names: str) -> None:
    assert len(set(result.column_names)) == result.num_columns
    for name in [*column_names.split(), "odd.`name`"]:
        assert set(result[name].to_pylist()) == {"mine"}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql_on_samples(spark: SparkSession, query) -> None:
    folder = sample_folder("sf0.01")
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(
            get_corpus_sql(query.__name__.removeprefix("query_"))
        ).to_arrow_table()
    assert_same_rows(query(spark, folder), expected)
