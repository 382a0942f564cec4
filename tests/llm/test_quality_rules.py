import random
import re
from collections import Counter

import numpy as np

from dealflow.llm.decision_list import Condition, DecisionList, learn_decision_list
from dealflow.llm.quality_rules import apply_quality_rules, learn_quality_rules
from dealflow.llm.tables import read_corpus_table
from dealflow.llm.text_statistics import STATISTICS, with_text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_dataframe,
    get_physical_plan,
    generate_random_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows_of, sample_folder

LABELS_SCHEMA = "doc_id bigint, quality int"
SYMBOL_RULE = DecisionList(((Condition("symbols_per_word", True, 0.5),),))


def compute_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_uppercase = (
        len(re.findall(pattern, text or "")) for pattern in ("[#*$%&|<>]", "[A-Z]")
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        n_uppercase,
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b a b",
        "a b c d a b",
        generate_random_text(1, 200_000) + " " + generate_random_text(1, 500),
    ]
    texts += [
        "".join(rng.choices("aaBé#|  \n\t", k=rng.randrange(80))) for _ in range(300)
    ]
    stats = with_text_statistics(create_dataframe(spark, enumerate(texts)))
    assert rows_of(stats, "doc_id", *STATISTICS) == [
        (doc_id, *compute_text_stats(text)) for doc_id, text in enumerate(texts)
    ]


def test_base_rules_handle_boundary_values_and_edge_cases(spark):
    half_repeated = f"{generate_random_text(1, 25)} {generate_random_text(2, 50)} {generate_random_text(1, 25)}"
    rows = [
        (None, None),
        (1, generate_random_text(1, 49)),
        (2, generate_random_text(1, 50)),
        (2, generate_random_text(1, 50)),
        (3, half_repeated),
        (
            4,
            half_repeated.replace(
                generate_random_text(2, 50), generate_random_text(2, 49)
            ),
        ),
        (5, generate_random_text(1, 60).replace(" ", "# ")),
    ]
    result = apply_quality_rules(
        add_conflicting_columns(
            create_dataframe(spark, rows), "words hashed KEPT n_words rule"
        ),
        SYMBOL_RULE,
    ).toArrow()
    assert rows_of(result, "doc_id", "base_failed", "rule", "kept") == [
        (None, True, None, False),
        (1, True, None, False),
        (2, False, None, True),
        (2, False, None, True),
        (3, False, None, True),
        (4, True, None, False),
        (5, False, "symbols_per_word > 0.5", False),
    ]
    assert_columns_preserved(result, "words hashed")


def test_conjunctions_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(2)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.9)
    rules = learn_decision_list(features, true_labels ^ (rng.random(6000) < 0.03)).rules

    predicted = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predicted == true_labels).mean() > 0.99
    assert {condition.feature for rule in rules[:2] for condition in rule[:2]} >= {
        "a",
        "b",
        "c",
    }


def test_random_or_constant_labels_yield_no_rules():
    rng = np.random.default_rng(3)
    features = {"noise": rng.random(3000), "constant": np.ones(3000)}
    assert learn_decision_list(features, rng.random(3000) < 0.2).rules == ()
    assert learn_decision_list(features, np.ones(3000, bool)).rules == ()


def test_rules_generalize_to_held_out_documents(spark):
    docs, labels = (
        read_corpus_table(spark, sample_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 4 > 0"), max_examples=1500)
    predictions = apply_quality_rules(
        docs.join(labels.where("doc_id % 4 = 0"), "doc_id"), rules
    )
    confusion_matrix = Counter(
        rows_of(predictions.where("NOT base_failed"), "quality", "kept")
    )

    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_learning_ignores_invalid_labels_and_handles_empty_input(spark):
    docs = create_dataframe(
        spark,
        [
            (doc_id, "# " * 60 if doc_id < 20 else generate_random_text(doc_id, 60))
            for doc_id in range(40)
        ],
    )
    conflicting_labels = [
        (doc_id, quality) for doc_id in range(20) for quality in (0, 1)
    ]
    labels = create_dataframe(
        spark,
        [
            *conflicting_labels,
            *((doc_id, 1) for doc_id in range(20, 40)),
            (None, 0),
            (3, None),
            (99, 0),
        ],
        LABELS_SCHEMA,
    )
    assert learn_quality_rules(docs, labels).rules == ()
    assert apply_quality_rules(
        docs.limit(0), learn_quality_rules(docs.limit(0), labels.limit(0))
    ).isEmpty()


def test_filtering_splits_text_once_without_shuffle_or_python_udfs(spark):
    docs = read_corpus_table(spark, sample_folder("sf0.001"), "documents")
    plan = get_physical_plan(apply_quality_rules(docs, SYMBOL_RULE).where("kept"))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("array_remove") == 1
