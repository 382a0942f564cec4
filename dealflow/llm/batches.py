"""Helpers for the Arrow record batches that Spark exchanges with Python workers."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

_BATCH_BYTES = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_VALUE = 64


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at a few megabytes in the session of ``df``, unless a limit is already configured.

    By default a batch holds up to 64 MB of text, and both the JVM and Python keep several copies. The limit is
    read at query execution time, so it must remain set on the session; it does not affect results.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of a few megabytes each."""

    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(list, zip(*buffer, strict=True))), schema=schema
        )

    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += sum(
            len(value) for value in row if isinstance(value, str | bytes)
        ) + _BYTES_PER_VALUE * len(row)
        if estimated_bytes >= _BATCH_BYTES:
            yield build_batch(buffer)
            buffer, estimated_bytes = [], 0
    if buffer:
        yield build_batch(buffer)


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Yield rows as tuples, without converting an entire batch to Python objects at once."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                ),
                strict=True
            )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a column of numeric lists into a NumPy array."""
    return pc.list_flatten(list_array).to_numpy()


def find_run_boundaries(values: np.ndarray, *extra_columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all given columns, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    for column in extra_columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find_sorted(sorted_values: np.ndarray, search_values: np.ndarray) -> np.ndarray:
    """Return the index of each search value in ``sorted_values``, or ``len(sorted_values)`` if it is not found."""
    indices = np.searchsorted(sorted_values, search_values)
    if len(sorted_values):
        indices[sorted_values.take(indices, mode="clip") != search_values] = len(
            sorted_values
        )
    return indices


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into row slices with about ``max_bytes`` of text each, to bound memory usage per slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    bounds = find_run_boundaries(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the words of non-null texts, after lowercasing A-Z and splitting on ASCII whitespace.

    Returns a 64-bit hash per distinct word, each word's index into those hashes, and the word count per text.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes,
        encoded.indices.to_numpy(),
        np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]),
    )
