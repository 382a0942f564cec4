"""Line-level deduplication across documents, to remove boilerplate such as menus, banners and footers.

Lines are shuffled as 128-bit hashes, range-partitioned and sorted by hash, document and position. This spreads a
very common line over many tasks and lets each task find duplicates in one streaming pass. The output is one
compressed bitmap per document; the text is not read again until the bitmaps are applied.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.llm.batches import limit_arrow_batch_size, iter_text_slices
from dealflow.llm.columns import (
    DOCUMENT_KEY,
    join_null_safe,
    select_keyed_texts,
    coalesce_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
    with_row_hash,
)
from dealflow.llm.tables import read_corpus_table
from dealflow.sources.scratch import Workspace, materialize

MIN_DOCUMENTS = 10

_OCCURRENCE_SORT_KEYS = ("line_hash", *DOCUMENT_KEY, "position")
_OCCURRENCE_SCHEMA = "line_hash binary, doc_id bigint, row_hash bigint, position int"
_SLICE_BYTES = 4 * 2**20


def drop_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False
) -> DataFrame:
    """Find common lines with :func:`build_keep_bitmaps` and remove them with :func:`apply_keep_bitmaps`."""
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_documents, keep_first))


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False
) -> DataFrame:
    """Return ``(doc_id, row_hash, n_lines, n_dropped, keep_bitmap)`` per document, marking the lines to keep.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z.
    A line found in at least ``min_documents`` documents is dropped from all of them. ``keep_first`` retains its
    first occurrence in the document with the lowest id (nulls first). Blank lines are always kept.

    ``keep_bitmap`` has one bit per line, most significant bit first, and is compressed with zlib.

    A null or empty text counts as one blank line. Duplicate rows with the same id and text count as one document.
    Different texts are distinct documents even if their ids are equal or null. Texts are never truncated, other
    columns are ignored, and empty input produces empty output.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    with Workspace() as workspace:
        texts = limit_arrow_batch_size(select_keyed_texts(docs))
        lines = workspace.store(
            texts.mapInArrow(_hash_lines, f"{_OCCURRENCE_SCHEMA}, n_lines int")
        )
        occurrences = lines.where(F.col("line_hash").isNotNull()).select(
            *_OCCURRENCE_SORT_KEYS
        )
        ordered = occurrences.repartitionByRange(
            *_OCCURRENCE_SORT_KEYS
        ).sortWithinPartitions(*_OCCURRENCE_SORT_KEYS)
        scan_partition = partial(_stream_occurrences, min_documents, keep_first)
        candidates = workspace.store(
            ordered.mapInArrow(scan_partition, f"{_OCCURRENCE_SCHEMA}, at_edge boolean")
        )
        dropped = candidates.where("NOT at_edge").union(
            _resolve_partition_boundaries(
                candidates.where("at_edge"), min_documents, keep_first
            )
        )

        line_counts = lines.where("position = 0").select(*DOCUMENT_KEY, "n_lines")
        counts_and_drops = line_counts.unionByName(
            dropped.select(*DOCUMENT_KEY, "position"), allowMissingColumns=True
        )
        per_document = counts_and_drops.groupBy(*DOCUMENT_KEY).agg(
            F.max("n_lines").cast("bigint").alias("n_lines"),
            F.collect_set("position").alias("dropped"),
        )
        bitmap = F.arrow_udf(_to_bitmaps, "binary")("n_lines", "dropped").alias(
            "keep_bitmap"
        )
        n_dropped = F.size("dropped").cast("bigint").alias("n_dropped")
        return materialize(
            per_document.select(*DOCUMENT_KEY, "n_lines", n_dropped, bitmap)
        )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each ``text`` by its bitmap, and add ``n_lines`` (before filtering) and ``n_dropped``.

    All rows are preserved. A text with every line dropped becomes empty, a null text stays null, and a text without
    a bitmap is unchanged and gets null counts. Existing ``n_lines`` and ``n_dropped`` columns are overwritten.
    """
    joined = join_null_safe(
        with_row_hash(alias_passthrough_columns(docs, "doc_id", "text")),
        bitmaps,
        DOCUMENT_KEY,
        "left",
    )
    filtered = limit_arrow_batch_size(joined).withColumn(
        "text", F.arrow_udf(_filter_lines, "string")("text", "keep_bitmap")
    )
    return restore_passthrough_columns(filtered, docs, "n_lines", "n_dropped")


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per line with the hash of its normalized text. Blank lines get a null hash."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
            docs = batch[row_slice]
            lines = pc.split_pattern(pc.ascii_lower(docs["text"]), "\n")
            keys = (
                pc.ascii_trim_whitespace(lines.values)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            doc_indices = pc.list_parent_indices(lines).to_numpy()
            yield pa.record_batch(
                {
                    "line_hash": pa.array(
                        [xxhash.xxh3_128_digest(key) if key else None for key in keys],
                        pa.binary(),
                    ),
                    **{name: docs[name].take(doc_indices) for name in DOCUMENT_KEY},
                    "position": np.arange(len(keys), dtype=np.int32)
                    - lines.offsets.to_numpy()[doc_indices],
                    "n_lines": lines.value_lengths().take(doc_indices),
                }
            )


def _stream_occurrences(
    min_documents: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan a sorted partition and yield the line occurrences to drop.

    Only a line's first ``min_documents`` documents are buffered; after that it is known to be common.
    A partition's first and last line hash may span other partitions, so occurrences in their leading documents
    are flagged ``at_edge`` and emitted for :func:`_resolve_partition_boundaries` to resolve.
    """

    def with_edge_flag(rows: pa.RecordBatch, at_edge: bool) -> pa.RecordBatch:
        return rows.append_column("at_edge", pa.repeat(at_edge, len(rows)))

    buffered, in_first_line = None, True
    for batch in filter(len, batches):
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        rows = rows.filter(_differs_from_previous_row(rows, "row_hash", "position"))
        is_new_line = _differs_from_previous_row(rows, "line_hash")
        is_new_doc = _differs_from_previous_row(rows, "line_hash", "row_hash")
        line_ids = np.cumsum(is_new_line) - 1
        running_doc_count = np.cumsum(is_new_doc)
        is_leading_doc = (
            running_doc_count - running_doc_count[is_new_line][line_ids] < min_documents
        )
        is_common = np.bincount(line_ids, is_new_doc)[line_ids] >= min_documents

        is_pending = is_leading_doc & (line_ids == line_ids[-1])
        at_edge = is_leading_doc & ~is_pending & (line_ids == 0) & in_first_line
        yield with_edge_flag(
            rows.filter(
                is_common & ~is_pending & ~at_edge & ~(is_new_line & keep_first)
            ),
            at_edge=False,
        )
        yield with_edge_flag(rows.filter(at_edge), at_edge=True)
        buffered = rows.filter(is_pending)
        in_first_line = in_first_line and line_ids[-1] == 0
    if buffered is not None:
        yield with_edge_flag(buffered, at_edge=True)


def _differs_from_previous_row(rows: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any of the given non-null columns."""
    differences = [
        pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy(zero_copy_only=False)
        for name in columns
    ]
    return np.concatenate([[True], np.any(differences, axis=0)])


def _resolve_partition_boundaries(
    boundary_rows: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the boundary occurrences to drop. Each partition emits at most ``min_documents`` documents per line."""
    line_window = Window.partitionBy("line_hash").orderBy(*DOCUMENT_KEY)
    ranked = boundary_rows.withColumns(
        {
            "document": F.dense_rank().over(line_window),
            "spared": (
                F.rank().over(line_window.orderBy(*DOCUMENT_KEY, "position")) == 1
            )
            & keep_first,
        }
    )
    counted = ranked.withColumn(
        "documents", F.max("document").over(Window.partitionBy("line_hash"))
    )
    return counted.where(
        (F.col("documents") >= min_documents) & ~F.col("spared")
    ).select(*boundary_rows.columns)


def _to_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    def encode_bitmap(line_count: int, dropped_positions: list[int]) -> bytes:
        keep_mask = np.ones(line_count, bool)
        keep_mask[dropped_positions] = False
        return zlib.compress(np.packbits(keep_mask), wbits=9)

    return pa.array(
        map(encode_bitmap, n_lines.to_pylist(), dropped.to_pylist()), pa.binary()
    )


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_bitmap(text: bytes | None, bitmap: bytes | None) -> bytes | None:
        if text is None or bitmap is None:
            return text
        keep_mask = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        return b"\n".join(compress(text.split(b"\n"), keep_mask.tobytes()))

    encoded = (text.as_py() for text in texts.cast(pa.binary()))
    return pa.array(map(apply_bitmap, encoded, bitmaps.to_pylist()), pa.binary()).view(
        pa.string()
    )


def query_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's original and dropped line counts, and the SHA-256 of its deduplicated text."""
    cleaned = drop_common_lines(read_corpus_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(coalesce_empty(), 256).alias("kept_sha256"),
    )
