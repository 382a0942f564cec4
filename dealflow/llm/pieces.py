"""SentencePiece encoding and decoding as column functions. They need no shuffle and ship only the vocabulary to executors."""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.columns import ColumnOrName
from dealflow.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    lengths_to_offsets,
    iter_text_slices,
)
from dealflow.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
    load_piece_model,
)
from dealflow.llm.prefix_table import PrefixEncoder
from dealflow.llm.tables import read_corpus_table

MODEL_FILE = "piece_bpe_32k.model"

_SLICE_BYTES = 2 * 2**20
_WORD_CACHE_SIZE = 2**18
_MAX_CACHED_WORD_LENGTH = 64


def load_default_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from ``model_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return load_piece_model(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize ``text``, adding ``ids`` (the token ids followed by the EOS id) and their count ``n_tokens``.

    Every row is encoded independently, including duplicates, and no text is truncated; a null or empty text yields
    only the EOS id. Tied merges are applied leftmost first. Existing ``ids`` and ``n_tokens`` columns are
    overwritten, other columns pass through, and empty input produces empty output.
    """
    encoded = limit_arrow_batch_size(docs).withColumn(
        "ids", encode_pieces("text", model, add_end=True)
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


def encode_pieces(
    text: ColumnOrName,
    model: PieceModel,
    add_start: bool = False,
    add_end: bool = False,
) -> Column:
    """Encode text as token ids, treating null as empty, invalid UTF-8 as U+FFFD and ``</s>`` as ordinary text."""
    prefix_ids = [model.start_id] * add_start
    suffix_ids = [model.end_id] * add_end
    if any(id_ not in range(len(model.pieces)) for id_ in prefix_ids + suffix_ids):
        raise ValueError("the model has no such start or end id")

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_slice = _make_slice_encoder(model, prefix_ids, suffix_ids)
        for texts in batches:
            for text_slice in iter_text_slices(texts, _SLICE_BYTES):
                yield encode_slice(texts[text_slice])

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into each expression that uses its result.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(
        F.make_valid_utf8(text)
    )


def decode_pieces(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD.

    The result is null if the array is null, or if it contains a null or an out-of-vocabulary id.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_ids = _make_decoder(model)
        for id_lists in batches:
            yield pa.array(
                (decode_ids(entry.values) for entry in id_lists), pa.binary()
            ).view(pa.string())

    return F.arrow_udf(decode, "string")(ids)


def _make_slice_encoder(
    model: PieceModel, prefix_ids: list[int], suffix_ids: list[int]
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that tokenizes a slice of texts word by word, encoding each distinct word once."""
    encoder = PrefixEncoder(model)
    encode_cached = lru_cache(_WORD_CACHE_SIZE)(encoder.encode)
    split_words = not any(
        SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in model.pieces
    )
    prefix = b" " * model.dummy_prefix
    space_mark = SPACE_MARK.encode()

    def encode(texts: pa.Array) -> pa.Array:
        prepared = [
            prefix + text.replace(space_mark, b" ") if text else b""
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        words, first_word_indices = _split_before_spaces(prepared, split_words)
        word_dict = words.dictionary_encode()
        encoded = [
            (
                encode_cached(word)
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else encoder.encode(word)
            )
            for word in word_dict.dictionary.to_numpy(zero_copy_only=False)
        ]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids_per_word = to_list_array(
            np.frombuffer(b"".join(encoded), np.int32), lengths_to_offsets(lengths)
        ).take(word_dict.indices)

        offsets = ids_per_word.offsets.to_numpy()[first_word_indices]
        special_ids = prefix_ids + suffix_ids
        insert_positions = np.array(
            [offsets[:-1]] * len(prefix_ids) + [offsets[1:]] * len(suffix_ids), np.int64
        ).T.ravel()
        ids = np.insert(
            ids_per_word.values.to_numpy(), insert_positions, special_ids * len(texts)
        )
        return to_list_array(ids, offsets + len(special_ids) * np.arange(len(offsets)))

    return encode


def _split_before_spaces(
    texts: list[bytes], split_words: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces, a boundary no piece can span, if ``split_words`` is set.

    Return the words and an offsets array: the index of each text's first word, followed by the total word count.
    """
    joined = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(joined) + 1, bool)
    if split_words:
        is_space = np.frombuffer(joined, np.uint8) == ord(" ")
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(joined)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _make_decoder(model: PieceModel) -> Callable[[pa.Array | None], bytes | None]:
    """Return a function that decodes one array of token ids to UTF-8 bytes."""

    def piece_to_bytes(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return {
            NORMAL: piece.replace(SPACE_MARK, " "),
            UNKNOWN: model.unknown_surface,
            CONTROL: "",
        }[kind].encode()

    replacement_id = len(model.pieces)
    piece_bytes = np.array(
        [*map(piece_to_bytes, model.pieces, model.kinds), "�".encode()], object
    )
    byte_values = np.array(
        [
            piece_bytes[id_][0] if kind == BYTE else 0
            for id_, kind in enumerate(model.kinds)
        ],
        np.uint8,
    )

    def decode(values: pa.Array | None) -> bytes | None:
        if values is None or values.null_count:
            return None
        ids = values.to_numpy()
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= len(model.pieces):
            return None

        # Non-byte pieces map to a zero byte here, which terminates any incomplete UTF-8 sequence.
        raw = byte_values[ids].tobytes()
        if not raw.isascii():
            sanitized = raw.decode(errors="surrogateescape").encode(errors="replace")
            ids = np.where(
                np.frombuffer(raw, np.uint8) == np.frombuffer(sanitized, np.uint8),
                ids,
                replacement_id,
            )

        text = b"".join(piece_bytes[ids].tolist())
        first_id = next(
            (id_ for id_ in values.to_numpy() if model.kinds[id_] != CONTROL), None
        )
        has_prefix = (
            model.dummy_prefix
            and first_id is not None
            and model.pieces[first_id].startswith(SPACE_MARK)
        )
        return text[1:] if has_prefix else text

    return decode


def query_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    model = load_default_piece_model()
    return encode_documents(
        read_corpus_table(spark, folder, "documents"), model
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode_pieces("ids", model), 256).alias("decoded_sha256"),
    )
