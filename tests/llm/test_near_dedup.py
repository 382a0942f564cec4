import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealflow.llm import near_dedup
from dealflow.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    query_near_duplicates,
)
from dealflow.llm.shingles import MinMaxHasher, SimilarityConfig, iter_shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_sql_on_samples,
    assert_columns_preserved,
    create_dataframe,
    get_physical_plan,
    generate_random_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import find_connected_components, rows_of


def shingles_of(text):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def deduplicate_brute_force(texts):
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    group_ids = {
        member: min(group)
        for group in find_connected_components(edges)
        for member in group
    }
    return [
        (
            doc_id,
            len(shingles),
            group_ids.get(doc_id, doc_id),
            group_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_random_text(rng.random(), 1)
    return " ".join(words)


def one_star_around_any_node(nodes, _work):
    """Simulate worst-case LSH banding, leaving nearly all edges to be found by cross-group comparisons."""
    return nodes.select(
        F.lit(nodes.first().node).cast("bigint").alias("pivot"), "node", "n_shingles"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("stars", [near_dedup._stars, one_star_around_any_node])
def test_groups_match_brute_force(spark, monkeypatch, stars):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 3000)
    monkeypatch.setattr(near_dedup, "_stars", stars)
    rng = random.Random(11)
    # Edits accumulate across successive copies, so many pairs are close to the similarity threshold.
    variants = [generate_random_text("family", 150)]
    for _ in range(150):
        variants.append(
            apply_random_edits(rng.choice(variants), rng.randint(2, 5), rng)
        )
    shared_passage_texts = [
        f"{generate_random_text('passage', 80)} {generate_random_text(seed, rng.randint(5, 60))}"
        for seed in range(100)
    ]
    boundary_texts = [
        generate_random_text("edge", 104),
        generate_random_text("edge", 79),
        generate_random_text("miss", 104),
        generate_random_text("miss", 78),
    ]
    short_texts = ["a b", "A\tb\n", "b a", "a b c d e", "a b c d", "É", "é"]
    texts = [
        *variants,
        *shared_passage_texts,
        *boundary_texts,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_random_text("hot", 30)] * 150,
    ]
    rng.shuffle(texts)

    groups = find_near_duplicate_groups(create_dataframe(spark, enumerate(texts)))
    assert rows_of(groups.drop("row_hash")) == deduplicate_brute_force(texts)


def test_large_near_duplicate_group_needs_few_pairwise_comparisons(spark, monkeypatch):
    original_confirmed_links = near_dedup._confirmed_links
    probe_counts = []

    def record_probe_count(members, *args):
        probe_counts.append(members.where("probes").count())
        return original_confirmed_links(members, *args)

    monkeypatch.setattr(near_dedup, "_confirmed_links", record_probe_count)
    rng = random.Random(12)
    base_text = generate_random_text("original", 150)
    texts = [
        *(apply_random_edits(base_text, rng.randint(1, 8), rng) for _ in range(600)),
        base_text,
    ]
    assert rows_of(
        find_near_duplicate_groups(create_dataframe(spark, enumerate(texts))).drop(
            "row_hash"
        )
    ) == deduplicate_brute_force(texts)
    assert probe_counts[-1] < 10


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (5, generate_random_text(1, 60)),
        (5, generate_random_text(1, 60)),
        (5, generate_random_text(1, 61)),
        (None, generate_random_text(1, 62)),
        (5, generate_random_text(2, 60)),
    ]
    rows += [
        (None, generate_random_text(3, 60)),
        (None, generate_random_text(3, 61)),
        (6, None),
        (7, None),
        (7, None),
    ]
    rows += [
        (8, generate_random_text(4, 200_000)),
        (9, generate_random_text(4, 190_000)),
    ]
    deduplicated = drop_near_duplicates(
        add_conflicting_columns(create_dataframe(spark, rows), "row_hash kept node")
    ).toArrow()
    assert rows_of(deduplicated, "doc_id") == [(None,), (5,), (5,), (6,), (7,), (8,)]
    assert_columns_preserved(deduplicated, "row_hash kept node")


def test_dropping_few_duplicates_does_not_shuffle_texts(spark):
    deduplicated = drop_near_duplicates(
        create_dataframe(
            spark,
            [
                (1, generate_random_text(1, 60)),
                (2, generate_random_text(1, 60)),
                (3, generate_random_text(2, 60)),
            ],
        )
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 3]
    assert (
        "Exchange hashpartitioning"
        not in get_physical_plan(deduplicated).partition("== Initial Plan ==")[0]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_dataframe(spark, [])).isEmpty()


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    hasher = MinMaxHasher(SimilarityConfig())
    texts = [
        generate_random_text(seed, length) for seed in range(3000) for length in (6, 8)
    ]
    signatures = [
        hasher.signature(shingles) for shingles in iter_shingle_sets(pa.array(texts), 5)
    ]
    estimates = np.mean(np.equal(signatures[::2], signatures[1::2]), axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.8 * 0.25 / len(signatures[0])


def test_query_matches_reference_sql(spark):
    assert_matches_sql_on_samples(spark, query_near_duplicates)
