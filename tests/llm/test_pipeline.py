import pytest

import corpus_pipeline
from dealflow.llm.pieces import decode_pieces, load_default_piece_model
from dealflow.llm.tables import CORPUS_SCHEMAS
from dealflow.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_dataframe,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support import rows_of

CONFLICTING_COLUMNS = (
    "kept rule n_words n_lines n_dropped row_hash epoch position weight"
)


def documents(spark, rows):
    document_rows = [
        (doc_id, text, None, source, text and len(text) or 0)
        for doc_id, text, source in rows
    ]
    return create_dataframe(spark, document_rows, CORPUS_SCHEMAS["documents"])


@pytest.fixture
def folder(spark, tmp_path):
    labels = [
        (doc_id, int(doc_id < 100), 0) for doc_id in (*range(30), *range(100, 115))
    ]
    create_dataframe(spark, labels, CORPUS_SCHEMAS["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    clean_texts = {doc_id: generate_random_text(doc_id, 80) for doc_id in range(60)}
    rows = [
        (doc_id, f"{text}\nShared footer", "small" if doc_id < 10 else "large")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (doc_id, generate_random_text(doc_id, 80).replace(" ", "### "), "small")
        for doc_id in range(100, 120)
    ]
    rows += [(200, generate_random_text(0, 78), "small"), (201, "too short", "small")]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")

    encoded = corpus_pipeline.run(spark, folder)
    decoded_rows = rows_of(
        encoded.select(
            "doc_id", decode_pieces("ids", load_default_piece_model()), "n_chars"
        )
    )

    assert set(decoded_rows) <= {
        (doc_id, text, len(text)) for doc_id, text in clean_texts.items()
    }
    sample_counts = [
        [doc_id for doc_id, *_ in decoded_rows].count(doc_id) for doc_id in clean_texts
    ]
    assert set(sample_counts[:10]) == {2, 3} and set(sample_counts[10:]) == {0, 1}


@pytest.mark.parametrize("empty", [False, True])
def test_each_stage_handles_edge_cases_and_preserves_input_columns(
    spark, folder, empty
):
    rows = [
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (None, generate_random_text(1, 60), "a"),
    ]
    rows += [(20, generate_random_text(2, 50_000), "a")] * 2
    docs = materialize(
        add_conflicting_columns(
            documents(spark, [] if empty else rows), CONFLICTING_COLUMNS
        )
    )
    results = [
        stage(spark, docs, folder).toArrow() for _, stage in corpus_pipeline.STAGES
    ]

    assert [result.column_names for result in results[:-1]] == [docs.columns] * 4
    if empty:
        assert not any(result.num_rows for result in results)
        return
    assert [result.num_rows for result in (*results[:3], results[4])] == [
        3,
        len(rows),
        len(rows) - 1,
        len(rows),
    ]
    for result in results:
        assert_columns_preserved(result, CONFLICTING_COLUMNS)
