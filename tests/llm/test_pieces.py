import hashlib
import os
import random
from array import array
from itertools import pairwise, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece

from dealflow.llm.piece_model import NORMAL, PieceModel, load_piece_model
from dealflow.llm.pieces import (
    MODEL_FILE,
    decode_pieces,
    load_default_piece_model,
    encode_documents,
    encode_pieces,
    query_piece_round_trip,
)
from dealflow.llm.prefix_table import PrefixEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_dataframe,
    get_physical_plan,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support import rows_of, sample_folder


@pytest.fixture(scope="module")
def model():
    return load_default_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )


def test_token_ids_match_sentencepiece(spark, model, library):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        "<s>a</s><unk><0x41>",
        "▁a▁ b",
        "\U0010ffff\ufffd",
        "漢字" * 3000,
        generate_random_text(1, 400_000),
        "a",
        "a",
    ]
    texts += [
        f"{char * count}{suffix}"
        for char in " -=.\r"
        for count in range(70)
        for suffix in ("", "the")
    ]
    texts += ["".join(rng.choices(model.pieces[259:], k=20)) for _ in range(3000)]
    encoded = encode_documents(
        add_conflicting_columns(
            create_dataframe(spark, enumerate(texts)), "ids n_tokens words"
        ),
        model,
    ).toArrow()

    expected = [library.encode(text or "", add_eos=True) for text in texts]
    assert rows_of(encoded, "doc_id", "ids", "n_tokens") == [
        (doc_id, ids, len(ids)) for doc_id, ids in enumerate(expected)
    ]
    assert_columns_preserved(encoded, "words")


def test_bos_and_eos_tokens_are_optional(spark, model, library):
    texts = [None, "", "a b", ""]
    options = list(product((False, True), repeat=2))
    columns = (
        encode_pieces("text", model, *option).alias(str(option)) for option in options
    )
    assert rows_of(
        create_dataframe(spark, enumerate(texts)).select("doc_id", *columns)
    ) == [
        (
            doc_id,
            *(
                library.encode(text or "", add_bos=add_bos, add_eos=add_eos)
                for add_bos, add_eos in options
            ),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_invalid_utf8_byte_is_encoded_as_replacement_character(spark, model, library):
    malformed_docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert rows_of(encode_documents(malformed_docs, model).select("ids")) == [
        (library.encode("a\ufffdb", add_eos=True),)
    ]


def test_decoding_matches_sentencepiece_and_returns_null_for_invalid_ids(
    spark, model, library
):
    rng = random.Random(9)
    candidate_ids = [
        0,
        1,
        2,
        259,
        264,
        28705,
        28708,
        *(3 + byte for byte in "▁é🙂 ?".encode() + b"\xc0\xed\xa0\xff"),
    ]
    valid_sequences = [
        rng.choices(candidate_ids, k=rng.randrange(8)) for _ in range(3000)
    ]
    invalid_sequences = [None, [None], [-1], [32_000]]
    df = create_dataframe(
        spark,
        enumerate(valid_sequences + invalid_sequences),
        "number int, ids array<int>",
    )
    decoded = [
        text for _, text in rows_of(df.select("number", decode_pieces("ids", model)))
    ]
    assert decoded == [library.decode(ids) for ids in valid_sequences] + [None] * len(
        invalid_sequences
    )


def merge_pieces_reference(text, scores):
    pieces = list(text)
    while candidates := [
        (-scores[a + b], index)
        for index, (a, b) in enumerate(pairwise(pieces))
        if a + b in scores
    ]:
        _, index = min(candidates)
        pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
    return pieces


def test_prefix_encoder_matches_reference_bpe_with_tied_scores_and_out_of_order_merges():
    rng = random.Random(10)
    for _ in range(200):
        multi_char_pieces = (
            "".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)
        )
        scores = {
            piece: float(rng.randrange(4)) for piece in ("a", "b", *multi_char_pieces)
        }
        vocabulary = PieceModel(
            tuple(scores), tuple(scores.values()), (NORMAL,) * len(scores)
        )
        encoder = PrefixEncoder(vocabulary)
        for text in ("".join(rng.choices("ab", k=25)) for _ in range(10)):
            pieces = [
                vocabulary.pieces[token_id]
                for token_id in array("i", encoder.encode(text))
            ]
            assert pieces == merge_pieces_reference(text, scores)


def test_rejects_non_bpe_model(tmp_path):
    # Appended protobuf fields override earlier ones, so these bytes set the trainer's model type to unigram.
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        Path(os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="not of the merge type"):
        load_piece_model(str(model_path))


def test_round_trip_on_sample_data_encodes_once_without_shuffle(spark, model, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    folder, expected = sample_folder("sf0.01"), []
    for doc_id, text in rows_of(
        pq.read_table(f"{folder}/documents.parquet"), "doc_id", "text"
    ):
        ids = library.encode(text, add_eos=True)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(library.decode(ids)),
            )
        )
    result = query_piece_round_trip(spark, folder)
    assert get_physical_plan(result).count(
        "encode("
    ) == 1 and "Exchange" not in get_physical_plan(result)
    assert rows_of(result) == expected
    assert encode_documents(create_dataframe(spark, []), model).isEmpty()
