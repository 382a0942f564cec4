import random
import zlib
from collections import defaultdict

import pytest

from dealflow.llm.line_dedup import (
    apply_keep_bitmaps,
    drop_common_lines,
    build_keep_bitmaps,
    query_line_dedup,
)
from dealflow.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_sql_on_samples,
    assert_columns_preserved,
    create_dataframe,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of

RESULT_SCHEMA = "doc_id bigint, text string, n_lines bigint, n_dropped bigint"


def deduplicate_lines_brute_force(rows, min_documents, keep_first):
    def get_line_keys(text):
        return [line.strip(" \t\n\v\f\r") for line in ascii_lower(text).split("\n")]

    docs_by_key = defaultdict(set)
    for row in rows:
        for key in set(get_line_keys(row[1])):
            docs_by_key[key].add(row)
    first_doc_by_key = {
        key: min(docs, key=lambda row: (row[0] is not None, row[0]))
        for key, docs in docs_by_key.items()
    }
    for doc_id, text in rows:
        retained_lines = []
        seen_keys = set()
        lines = (text or "").split("\n")
        for line, key in zip(lines, get_line_keys(text), strict=True):
            keep_as_first_occurrence = (
                keep_first
                and key not in seen_keys
                and first_doc_by_key[key] == (doc_id, text)
            )
            if (
                not key
                or len(docs_by_key[key]) < min_documents
                or keep_as_first_occurrence
            ):
                retained_lines.append(line)
            seen_keys.add(key)
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            lines
        ), len(lines) - len(retained_lines)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(10, False), (1, True), (60, True)]
)
def test_counts_lines_across_batches_and_partitions(spark, min_documents, keep_first):
    rng = random.Random(4)

    def generate_line():
        return rng.choice(
            ["Menu", " MENU\t\r", "", f"line {int(rng.paretovariate(0.5))}", "É", "é"]
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randrange(12))))
        for doc_id in range(120)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, "menu\nown"),
        *[(300, "repeated\nmenu")] * 70,
        (5, "same id"),
    ]
    rows += [(400, "one line, over and over\n" * 1500)]
    docs_df = add_conflicting_columns(
        create_dataframe(spark, rows), "row_hash keep_bitmap n_lines"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        result = drop_common_lines(docs_df, min_documents, keep_first).toArrow()

    expected_df = create_dataframe(
        spark,
        deduplicate_lines_brute_force(rows, min_documents, keep_first),
        RESULT_SCHEMA,
    )
    assert_same_rows(result.select(expected_df.columns), expected_df)
    assert_columns_preserved(result, "row_hash keep_bitmap")


def test_bitmaps_are_compressed_and_threshold_is_exact(spark):
    rows = [(doc_id, "in ten\nin nine") for doc_id in range(9)] + [
        (9, "x\n" * 100_000 + "in ten")
    ]
    bitmaps_df = build_keep_bitmaps(create_dataframe(spark, rows))
    bitmap_by_doc = dict(rows_of(bitmaps_df, "doc_id", "keep_bitmap"))
    assert zlib.decompress(bitmap_by_doc[0]) == bytes([0b01000000])
    assert (
        zlib.decompress(bitmap_by_doc[9]) == b"\xff" * 12_500 + b"\0"
        and len(bitmap_by_doc[9]) < 100
    )

    result_df = apply_keep_bitmaps(
        create_dataframe(spark, [rows[0], (1, "in ten\nedited since")]), bitmaps_df
    )
    assert rows_of(result_df) == [
        (0, "in nine", 2, 1),
        (1, "in ten\nedited since", None, None),
    ]


def test_handles_empty_input(spark):
    assert drop_common_lines(create_dataframe(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark):
    assert_matches_sql_on_samples(spark, query_line_dedup)
