import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dealflow.llm.mixing import MixtureConfig, mix_sources, compute_temperature_weights
from tests.llm.support import (
    assert_columns_preserved,
    create_dataframe,
    get_physical_plan,
    generate_random_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows_of

DOCS_SCHEMA = "doc_id bigint, text string, source string"
SOURCE_SIZES = {"large": 900_000, "middle": 90_000, None: 9_000, "small": 1_000}


def compute_source_weights(spark, config):
    sources = create_dataframe(
        spark, [*SOURCE_SIZES.items(), ("wordless", 0)], "source string, tokens bigint"
    )
    return {
        row.source: row
        for row in compute_temperature_weights(sources, config).collect()
    }


def entropy_share(weights):
    return -sum(
        row.weight * math.log(row.weight) for row in weights.values()
    ) / math.log(len(weights))


def test_exponent_meets_entropy_target(spark):
    weights = compute_source_weights(
        spark, MixtureConfig(entropy_share=0.7, max_epochs=1000)
    )
    scaled_sizes = {
        source: tokens ** weights["large"].exponent
        for source, tokens in SOURCE_SIZES.items()
    }
    assert 0.7 <= entropy_share(weights) < 0.70001
    assert {source: row.weight for source, row in weights.items()} == pytest.approx(
        {
            source: size / sum(scaled_sizes.values())
            for source, size in scaled_sizes.items()
        }
    )


def test_max_epochs_takes_precedence_over_entropy_target(spark):
    weights = compute_source_weights(
        spark, MixtureConfig(entropy_share=1, max_epochs=3, budget=500_000)
    )
    assert 2.999 <= weights["small"].epochs <= 3
    assert sum(row.quota for row in weights.values()) == pytest.approx(500_000, abs=2)


def test_low_entropy_target_keeps_source_sizes_and_infeasible_limits_raise(spark):
    assert {
        source: row.quota
        for source, row in compute_source_weights(
            spark, MixtureConfig(entropy_share=0.1)
        ).items()
    } == SOURCE_SIZES
    with pytest.raises(ValueError, match="can't fill"):
        compute_source_weights(spark, MixtureConfig(max_epochs=2, budget=2_000_001))
    with pytest.raises(ValueError, match="entropy_share"):
        MixtureConfig(entropy_share=1.5)


@pytest.mark.usefixtures("as_if_large")
def test_fills_source_quotas_with_full_epochs_and_sampled_remainder(spark):
    sources = ["large"] * 600 + ["small"] * 60 + [None] * 30
    rows = [
        (i, generate_random_text(i, 5 + i % 20), source)
        for i, source in enumerate(sources)
    ]
    edge_case_rows = [
        (None, generate_random_text("x", 9), "small"),
        (900, None, "small"),
        (901, "", "wordless"),
        *[(902, "a b", "large")] * 3,
    ]
    docs = create_dataframe(spark, rows + edge_case_rows, DOCS_SCHEMA)
    config = MixtureConfig(entropy_share=0.8, blocks_per_source=16)
    mixed = mix_sources(
        add_conflicting_columns(docs, "draw block tokens epochs epoch"), config
    )
    assert not re.search("Python|Arrow", get_physical_plan(mixed))

    mixed = mixed.toArrow()
    sampled_tokens = Counter()
    weights = {}
    epochs = defaultdict(list)
    for doc_id, epoch, text, source, weight in rows_of(
        mixed, "doc_id", "epoch", "text", "source", "weight"
    ):
        sampled_tokens[source] += len(split_words(text))
        weights[source] = weight
        epochs[doc_id].append(epoch)
    budget = sum(len(split_words(text)) for _, text, _ in rows + edge_case_rows)
    assert weights.keys() == {"large", "small", None}
    for source, weight in weights.items():
        assert 0 <= round(weight * budget) - sampled_tokens[source] < 24
        epoch_sequences = {
            tuple(epochs[doc_id])
            for doc_id, _, doc_source in rows
            if doc_source == source
        }
        assert epoch_sequences == {
            tuple(range(n_epochs))
            for n_epochs in (len(min(epoch_sequences)), len(min(epoch_sequences)) + 1)
        }
    assert len(epochs[902]) in (0, 3)
    assert_columns_preserved(mixed, "draw block tokens epochs")

    ordered_sources = [source for _, source in rows_of(mixed, "position", "source")]
    assert ordered_sources[: len(ordered_sources) // 2].count(
        "large"
    ) / ordered_sources.count("large") == pytest.approx(0.5, abs=0.25)
    key_columns = ("doc_id", "epoch")
    assert rows_of(mix_sources(docs.repartition(7), config), *key_columns) == rows_of(
        mixed, *key_columns
    )


def test_returns_empty_for_document_over_budget_or_empty_input(spark):
    docs = create_dataframe(spark, [(1, "a", "only")], DOCS_SCHEMA)
    assert mix_sources(docs, MixtureConfig(budget=10), tokens=F.lit(10**12)).isEmpty()
    assert mix_sources(docs.limit(0)).isEmpty()
