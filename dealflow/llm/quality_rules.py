"""A document quality filter with interpretable rules learned from labelled documents.

Two fixed rules apply first: a document fails if it has fewer than 50 words, or if more than half of its words are in
repeated trigrams. The learned rules classify the rest. Applying them takes one scan, with no shuffle or Python UDFs.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.decision_list import DecisionList, learn_decision_list
from dealflow.llm.tables import read_corpus_table
from dealflow.llm.text_statistics import with_text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 10_000


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules that reject documents similar to those with ``quality`` 0 in ``labels``.

    At most ``max_examples`` labelled documents are sampled, by a hash of ``doc_id``. This bounds both the
    broadcast ids and the feature rows collected to the driver. Documents that fail the fixed rules are excluded,
    since the learned rules never need to classify such documents.

    Labels that are null, conflict or match no document are ignored, and duplicate rows count once.
    No rules are learned unless both classes are present.
    """
    sample_key = F.xxhash64("doc_id")
    is_bad = F.col("quality") == 0
    doc_labels = labels.groupBy("doc_id").agg(
        F.every(is_bad).alias("bad"), F.some(is_bad).alias("ever_bad")
    )
    consistent_labels = doc_labels.where(
        F.col("doc_id").isNotNull() & (F.col("bad") == F.col("ever_bad"))
    )
    sampled_labels = (
        consistent_labels.select("doc_id", "bad")
        .orderBy(sample_key)
        .limit(max_examples)
    )

    features = _build_feature_columns()
    stats_df = with_text_statistics(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    eligible_df = stats_df.where(~_fails_fixed_rules())
    train_df = eligible_df.select(
        sample_key.alias("draw"), "bad", F.array(*features.values()).alias("values")
    ).distinct()
    rows = train_df.orderBy("draw", "values").take(max_examples)

    values = np.array([row["values"] for row in rows], float).reshape(-1, len(features))
    return learn_decision_list(
        dict(zip(features, values.T, strict=True)),
        np.array([row.bad for row in rows], bool),
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add text statistics, ``base_failed``, ``rule`` (the first learned rule violated) and ``kept`` to each row.

    Each row is evaluated independently on its full ``text``, so duplicate rows and nulls in other columns are
    preserved. Null or empty text has no words and fails. Input columns with the same names as the added ones are
    overwritten, and empty input produces empty output.
    """
    rule_columns = {
        "base_failed": _fails_fixed_rules(),
        "rule": rules.first_match(_build_feature_columns()),
    }
    evaluated_df = with_text_statistics(docs).withColumns(rule_columns)
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )


def _fails_fixed_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _build_feature_columns() -> dict[str, Column]:
    """Return the features that rules can test. All are ratios, so rules are independent of document length."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


def query_quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Learn rules from the labelled documents and return every document's statistics and filter result."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    evaluated_df = apply_quality_rules(
        docs, learn_quality_rules(docs, read_corpus_table(spark, corpus_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select("doc_id", *count_columns, "base_failed", "kept", "rule")
