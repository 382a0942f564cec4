"""Convert raw documents to token ids: quality filtering, line dedup, near dedup, source mixing and encoding.

Each stage consumes the output of the previous one. All stages except the last preserve their input columns.
Texts are never truncated, extra columns pass through, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``, where ``TABLES`` holds ``documents`` and ``labels``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from dealflow.llm.line_dedup import drop_common_lines
from dealflow.llm.mixing import mix_sources
from dealflow.llm.near_dedup import drop_near_duplicates
from dealflow.llm.pieces import load_default_piece_model, encode_documents
from dealflow.llm.quality_rules import apply_quality_rules, learn_quality_rules
from dealflow.llm.tables import read_corpus_table
from dealflow.session import build_session, eager_shuffle_cleanup
from dealflow.sources.scratch import Workspace, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the ``labels`` table.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return restore_passthrough_columns(
        apply_quality_rules(alias_passthrough_columns(docs, "text"), rules).where(
            "kept"
        ),
        docs,
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and recompute ``n_chars``. No documents are dropped.

    Null texts stay null, texts with only common lines become empty, and duplicate rows count as one document.
    """
    cleaned = drop_common_lines(
        alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    )
    return restore_passthrough_columns(
        cleaned.withColumn("n_chars", F.length("text").cast("bigint")), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Duplicate rows collapse to one, null ids sort last, and texts without words form singleton clusters.
    """
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row each time a document is sampled.

    Null is treated as a separate source, sources with no words are dropped, and duplicate rows count individually.
    """
    return restore_passthrough_columns(
        mix_sources(alias_passthrough_columns(docs, "doc_id", "text", "source")), docs
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and token count. Null or empty text yields only the end token."""
    return encode_documents(docs, load_default_piece_model()).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", balance_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to Parquet and read by the next."""
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    with eager_shuffle_cleanup(spark), Workspace() as workspace:
        for stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
