"""Schemas, reader and reference SQL for the corpus tables, stored in a directory as ``<name>.parquet``."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

# The Parquet files may use narrower numeric types.
CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        f"{corpus_dir}/{table_name}.parquet"
    )


def get_corpus_sql(name: str) -> str:
    """Return the DuckDB reference SQL used to independently verify the output of ``query_<name>``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
