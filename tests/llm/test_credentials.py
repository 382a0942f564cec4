"""Tests for credential detection. All keys, passwords, accounts and hosts are fake."""

import hashlib
import random
import re

import pytest

from dealflow.llm.credentials import (
    find_credentials,
    query_secret_scan,
    with_credential_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_dataframe,
    get_physical_plan,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support import rows_of

ACCESS = "AKIA" + "MADEUP" * 3
MATERIAL = "Made/Up+" * 5
CASES = {
    "pwd=tulip": [],
    "user=ada host=db.example": [],
    MATERIAL: [],
    f"{MATERIAL} https://docs.example/page": [],
    f"🙂 {ACCESS}\n{MATERIAL}": [("access", ACCESS), ("key_material", MATERIAL)],
    f"{ACCESS}\n \n{MATERIAL}": [("access", ACCESS)],
    f"{ACCESS}\n[other]\n{MATERIAL}": [("access", ACCESS)],
    f"{ACCESS}\r\n---\r\n{MATERIAL}": [("access", ACCESS)],
    f"{ACCESS}{' ' * 200}{MATERIAL}": [("access", ACCESS), ("key_material", MATERIAL)],
    f"{ACCESS}{' ' * 201}{MATERIAL}": [("access", ACCESS)],
    "Server=db.example:1433;Uid=ada;Pwd=tulip;": [
        ("host", "db.example:1433"),
        ("account", "ada"),
        ("short_password", "tulip"),
    ],
    "see postgres://ada:tu!ip@db.example/sales": [
        ("url_user", "ada"),
        ("url_password", "tu!ip"),
        ("url_host", "db.example"),
    ],
    "login: ada, password: 'madeupmadeup'": [
        ("account", "ada"),
        ("assign", "madeupmadeup"),
    ],
    "token=token: madeupmadeupmadeup": [],
}


def find_strong_spans(text):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_regex}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_strong_findings_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        "Password",
        "token",
        "API_KEY",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "AKIA",
        "MADEUP7",
        "0a1b2c3d",
        "🙂",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        *CASES,
        generate_random_text(1, 100_000) + f" secret={'ab12' * 5} {ACCESS}" * 3000,
    ]
    create_dataframe(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    scan_df = query_secret_scan(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(scan_df)
    )
    for (_, *counts, digest, spans, _), text in zip(
        rows_of(scan_df), texts, strict=True
    ):
        expected = find_strong_spans(text)
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(","))


@pytest.mark.usefixtures("as_if_large")
def test_weak_findings_require_nearby_related_match(spark):
    rows = [
        *enumerate(CASES),
        *((None, text) for text in CASES),
        *enumerate(CASES),
        (99, None),
    ]
    result = with_credential_spans(
        add_conflicting_columns(
            create_dataframe(spark, rows), "row_hash kind start spans"
        )
    ).toArrow()
    assert result.num_rows == len(rows)
    for row in result.to_pylist():
        findings = [
            (span["kind"], row["text"][span["value_start"] : span["end"]])
            for span in row["spans"]
        ]
        assert findings == CASES.get(row["text"], [])
    assert_columns_preserved(result, "row_hash kind start")


def test_binned_range_join_matches_brute_force(spark):
    rng, max_gap = random.Random(7), 25
    fragments = ["pwd=tulip", "user=ada", "pwd=" + "z" * 70]
    texts = [
        "".join(rng.choice(fragments) + " " * rng.randint(1, 40) for _ in range(12))
        for _ in range(100)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = [
            (match[1], *match.span(2)) for match in re.finditer(r"(\w+)=(\w+)", text)
        ]
        for key, start, end in spans:
            if any(
                other_key != key
                and max(other_start - end, start - other_end) <= max_gap
                for other_key, other_start, other_end in spans
            ):
                expected.append((doc_id, start))
    assert (
        rows_of(
            find_credentials(create_dataframe(spark, enumerate(texts)), max_gap),
            "doc_id",
            "start",
        )
        == expected
    )


def test_handles_empty_input(spark):
    assert with_credential_spans(create_dataframe(spark, [])).isEmpty()
