import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dealflow.llm import lm_scoring, seating, word_ids
from dealflow.llm.lm_scoring import fit_and_score, query_lm_scores, score_documents
from dealflow.llm.packed import unpack_integers
from dealflow.llm.pitman_yor import TileGrid, SamplingConfig, GibbsSweep
from dealflow.llm.seating import sample_table_counts
from dealflow.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_dataframe,
    generate_random_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows_of, sample_folder

END_TOKEN = ""
SAMPLING = SamplingConfig(
    strength=2, parent_strength=3, burn_in=1, samples=2, tile_tokens=400
)


def tokenize(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


def compute_unigram_stats(text, counts, total):
    tokens = tokenize(text)
    smoothed_total = total + 0.5 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), pytest.approx(score)


def enumerate_seatings(num_customers):
    """Return the table sizes of every Chinese restaurant process seating of distinguishable customers."""
    if not num_customers:
        return [()]
    return [
        (*sizes[:table], size + 1, *sizes[table + 1 :])
        for sizes in enumerate_seatings(num_customers - 1)
        for table, size in enumerate((*sizes, 0))
    ]


def test_sampled_table_counts_match_exact_distribution():
    discount = 0.8
    weight = 0.7
    unnormalized_probs = np.zeros(7)
    for sizes in enumerate_seatings(6):
        unnormalized_probs[len(sizes)] += weight ** len(sizes) * math.prod(
            n - discount for size in sizes for n in range(1, size)
        )
    customer_counts = np.tile([6, 1, 3], 100_000)
    table_counts = sample_table_counts(
        customer_counts,
        np.full(len(customer_counts), weight),
        discount,
        np.random.default_rng(1),
    )
    assert np.bincount(table_counts[::3]) / 100_000 == pytest.approx(
        unnormalized_probs / unnormalized_probs.sum(), abs=0.005
    )
    assert ((table_counts >= 1) & (table_counts <= customer_counts)).all()


@pytest.mark.parametrize("weight", [0.0, 0.5, 30, 300, 3000, 1e9])
def test_large_count_approximation_is_close_to_exact_sampler(monkeypatch, weight):
    def draw_samples():
        return sample_table_counts(
            np.full(3000, 1100), np.full(3000, weight), 0.8, np.random.default_rng(2)
        )

    approximate = draw_samples()
    monkeypatch.setattr(seating, "EXACT_CUSTOMERS", 2000)
    exact = draw_samples()
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.01, abs=0.1)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.06, abs=0.1)


def test_gibbs_sweeps_converge_to_exact_posterior_for_two_contexts_with_shared_parent():
    customer_counts = np.array([[5, 2], [3, 4]])
    config = SamplingConfig(0.6, 2, parent_discount=0.5, parent_strength=3)

    def rising_factorial(start, step, count):
        return math.prod(start + step * n for n in range(count))

    def sum_seating_weights(num_customers, num_tables):
        seatings = (
            sizes
            for sizes in enumerate_seatings(num_customers)
            if len(sizes) == num_tables
        )
        return sum(
            math.prod(
                rising_factorial(1 - config.discount, 1, size - 1) for size in sizes
            )
            for sizes in seatings
        )

    def compute_posterior_weight(table_counts):
        context_term = math.prod(
            rising_factorial(config.strength, config.discount, total)
            for total in table_counts.sum(axis=1)
        )
        parent_term = math.prod(
            rising_factorial(1 - config.parent_discount, 1, total - 1)
            for total in table_counts.sum(axis=0)
        )
        parent_term /= rising_factorial(config.parent_strength, 1, table_counts.sum())
        return (
            context_term
            * parent_term
            * math.prod(
                map(sum_seating_weights, customer_counts.flat, table_counts.flat)
            )
        )

    states = [
        np.reshape(table_counts, (2, 2))
        for table_counts in product(
            *(range(1, count + 1) for count in customer_counts.flat)
        )
    ]
    chain = [customer_counts]
    # Each of the two words is in its own shard.
    for iteration in range(3000):
        table_counts, tables_by_word = chain[-1], chain[-1].sum(axis=0)
        sweep = GibbsSweep(TileGrid((1, 1), 1), config, iteration, tables_by_word)
        parent_probs = [
            sweep.parent_probabilities(shard, tables_by_word[[shard]])
            for shard in range(2)
        ]
        weights = np.outer(
            sweep.openness(0, table_counts.sum(axis=1)), parent_probs
        ).ravel()
        sampled_counts = sample_table_counts(
            customer_counts.ravel(),
            weights,
            config.discount,
            np.random.default_rng(iteration),
        )
        chain.append(sampled_counts.reshape(2, 2))
    expected = np.average(
        states, axis=0, weights=list(map(compute_posterior_weight, states))
    )
    assert np.mean(chain[10:], axis=0) == pytest.approx(expected, abs=0.08)


def collect_bigram_amounts(counts_df, model):
    """Unpack a tiled model table into counts keyed by (context ID, word ID)."""
    grid = model.grid
    bigram_tiles = model.dishes.toArrow().sort_by("tile")
    count_tiles = counts_df.toArrow().sort_by("tile")
    counts = Counter()
    for tile, deltas, packed_counts in zip(
        bigram_tiles["tile"].to_pylist(),
        bigram_tiles["gaps"],
        count_tiles["by_pair"],
        strict=True,
    ):
        for bigram_index, count in zip(
            np.cumsum(unpack_integers(deltas)).tolist(),
            unpack_integers(packed_counts).tolist(),
            strict=True,
        ):
            (context, word), (row, column) = divmod(bigram_index, grid.width), divmod(
                tile, grid.shards
            )
            counts[context * grid.shards + row, word * grid.shards + column] = count
    return counts


def build_reference_probability_fn(customer_counts, table_counts, vocab_size):
    customers_by_context = Counter()
    tables_by_context = Counter()
    tables_by_word = Counter()
    for (context, word), count in customer_counts.items():
        customers_by_context[context] += count
        tables_by_context[context] += table_counts[context, word]
        tables_by_word[word] += table_counts[context, word]

    def compute_probability(context, word):
        parent_backoff_mass = (
            SAMPLING.parent_strength + SAMPLING.parent_discount * vocab_size
        )
        parent_prob = max(
            tables_by_word[word] - SAMPLING.parent_discount, 0
        ) + parent_backoff_mass / (vocab_size + 1)
        parent_prob /= SAMPLING.parent_strength + tables_by_word.total()
        discounted_count = (
            customer_counts[context, word]
            - SAMPLING.discount * table_counts[context, word]
        )
        backoff_term = (
            SAMPLING.strength + SAMPLING.discount * tables_by_context[context]
        ) * parent_prob
        return (discounted_count + backoff_term) / (
            SAMPLING.strength + customers_by_context[context]
        )

    return compute_probability


@pytest.mark.usefixtures("as_if_large")
def test_scores_use_mean_probability_over_posterior_samples(spark, monkeypatch):
    monkeypatch.setattr(word_ids, "CHUNK_BYTES", 1500)
    monkeypatch.setattr(word_ids, "LOOKUPS_PER_GROUP", 20)
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_GROUP", 2000)
    rng = random.Random(3)
    words = ["The", "the", "the", *generate_random_text(1, 12).split()]
    texts = [
        *(" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(120)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, "the unnamed"),
        (500, "the " * 10_000 + "unseen"),
    ]
    docs_df = add_conflicting_columns(
        create_dataframe(spark, rows), "training chunk score"
    )
    model, scores_df = fit_and_score(docs_df, F.col("doc_id") % 5 > 0, SAMPLING)

    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 5
    ]
    counts = Counter(token for text in training_texts for token in tokenize(text))
    vocab_text = " ".join({token for _, text in rows for token in tokenize(text)})
    encoded_df = model.vocabulary.encode(
        materialize(
            word_ids.tokenize(create_dataframe(spark, [(0, vocab_text)]), F.lit(False))
        )
    )
    token_to_id = dict(
        zip(
            tokenize(vocab_text),
            unpack_integers(encoded_df.toArrow()["ids"][0]).tolist(),
            strict=True,
        )
    )

    def count_bigrams(text):
        return Counter(
            pairwise(token_to_id[token] for token in [END_TOKEN, *tokenize(text)])
        )

    customer_counts = collect_bigram_amounts(model.dishes, model)
    samples = [collect_bigram_amounts(sample_df, model) for sample_df in model.seatings]
    assert model.grid.shards == 3 and customer_counts == sum(
        map(count_bigrams, training_texts), Counter()
    )
    assert samples[0] != samples[1]
    assert all(
        1 <= table_counts[bigram] <= count
        for table_counts in samples
        for bigram, count in customer_counts.items()
    )

    predictors = [
        build_reference_probability_fn(customer_counts, table_counts, len(counts))
        for table_counts in samples
    ]
    assert sum(
        predictors[0](token_to_id["the"], token_to_id[word])
        for word in [*counts, "unseen"]
    ) == pytest.approx(1)
    columns = ("doc_id", "n_tokens", "n_known", "unigram_score", "score")
    scored_rows = rows_of(scores_df, *columns)
    assert len(scored_rows) == len(rows)
    for doc_id, *unigram_stats, score in scored_rows:
        text = dict(rows)[doc_id]
        log_probs = (
            n * math.log10(np.mean([predictor(*bigram) for predictor in predictors]))
            for bigram, n in count_bigrams(text).items()
        )
        assert (*unigram_stats, score) == (
            *compute_unigram_stats(text, counts, counts.total()),
            pytest.approx(sum(log_probs)),
        )

    rescored_rows = rows_of(score_documents(docs_df.repartition(3), model), *columns)
    assert rescored_rows == [pytest.approx(row) for row in scored_rows]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    folder = sample_folder("sf0.01")
    texts = dict(
        rows_of(pq.read_table(f"{folder}/documents.parquet"), "doc_id", "text")
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )

    scores = query_lm_scores(spark, folder).collect()
    total = counts.total()
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids and len(
        scores
    ) == len(texts)
    for row in scores:
        assert (row.n_tokens, row.n_known, row.base_score) == compute_unigram_stats(
            texts[row.doc_id], counts, total
        )
        assert (row.train_tokens, row.perplexity) == (
            total,
            pytest.approx(10 ** (-row.score / row.n_tokens)),
        )
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.9


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_scores_are_zero_without_training_data(spark, rows):
    _, scores_df = fit_and_score(
        create_dataframe(spark, rows),
        F.lit(False),
        SamplingConfig(burn_in=0, samples=1),
    )
    assert rows_of(scores_df, "doc_id", "n_known", "unigram_score", "score") == [
        (row[0], 0, 0, 0) for row in rows
    ]
