"""Encode a corpus as word IDs, using a vocabulary of any size that is never collected or broadcast.

Documents are batched into *chunks* of about a million tokens. Words are deduplicated within each chunk and shuffled
to the vocabulary *bucket* they hash to, so even the most frequent word produces only one entry per chunk. A word's ID
is ``rank * buckets + bucket``, ranked by descending count; rank 0 is reserved for out-of-vocabulary words.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.batches import (
    dictionary_encode_words,
    find_sorted,
    flat,
    limit_arrow_batch_size,
    to_list_array,
    lengths_to_offsets,
    find_run_boundaries,
)
from dealflow.llm.columns import coalesce_empty
from dealflow.llm.packed import pack_integers, sum_by_key, unpack_integers
from dealflow.sources.scratch import materialize

CHUNK_BYTES = 8 * 2**20
LOOKUPS_PER_GROUP = 2_000_000
# Additive smoothing constant for the unigram score.
UNIGRAM_SMOOTHING = 0.5

# Hash of the end-of-text token. Word hashes are always odd, so they can't collide with it.
_END_TOKEN = 0
_BYTES_PER_DOCUMENT = 32
_DOCUMENTS_SCHEMA = "chunk string, doc_id array<bigint>, training array<boolean>, n_tokens array<bigint>"
_CHUNK_SCHEMA = f"{_DOCUMENTS_SCHEMA}, train_tokens bigint, n_words bigint, words binary, counts binary, tokens binary"
_ENCODED_SCHEMA = f"{_DOCUMENTS_SCHEMA}, n_known array<bigint>, unigram_score array<double>, ids binary"


def tokenize(docs: DataFrame, training: Column) -> DataFrame:
    """Tokenize texts into chunks, lowercasing A-Z and appending an end token to each text. Materialize before use."""
    is_training = F.coalesce(training, F.lit(False)).alias("training")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), is_training, coalesce_empty().alias("text")
    )
    return limit_arrow_batch_size(texts).mapInArrow(
        partial(_tokenize_batches, CHUNK_BYTES), _CHUNK_SCHEMA
    )


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary of the training documents, sharded by word ID modulo ``shards``."""

    # One row per bucket; there are shards**2 buckets.
    table: DataFrame
    tokens: int
    # The number of words in each shard, and an upper bound on the IDs within a shard.
    shard_words: tuple[int, ...]
    shard_width: int

    @property
    def shards(self) -> int:
        return len(self.shard_words)

    @classmethod
    def count(cls, chunks: DataFrame, tokens_per_bucket: int) -> Self:
        """Count the words of all training documents. Collects only one row per shard, or sqrt(buckets) in total."""
        n_tokens = chunks.agg(F.sum("train_tokens")).first()[0] or 0
        n_shards = max(2, math.ceil(math.sqrt(n_tokens / tokens_per_bucket)))
        by_bucket = _group_words_by_bucket(chunks, n_shards**2).groupBy("bucket")
        table = materialize(
            by_bucket.applyInArrow(
                _aggregate_word_counts,
                "bucket int, size bigint, words binary, counts binary",
            )
        )

        shard_stats = (
            table.groupBy(F.col("bucket") % n_shards)
            .agg(F.sum("size"), F.max("size"))
            .collect()
        )
        shard_words = dict.fromkeys(range(n_shards), 0) | {
            shard: total for shard, total, _ in shard_stats
        }
        n_ranks = 1 + max((max_size for *_, max_size in shard_stats), default=0)
        return cls(table, n_tokens, tuple(shard_words.values()), n_ranks * n_shards)

    def encode(self, chunks: DataFrame) -> DataFrame:
        """Replace the chunks' tokens with ``ids``, and add each document's ``n_known`` and ``unigram_score``."""
        buckets = self.shards**2
        # Salt the lookups and replicate each bucket when the corpus is much larger than the training set.
        n_replicas = 1 + (chunks.agg(F.sum("n_words")).first()[0] or 0) // (
            buckets * LOOKUPS_PER_GROUP
        )
        lookups = (
            _group_words_by_bucket(chunks, buckets)
            .drop("counts")
            .withColumn("copy", F.pmod(F.hash("chunk"), n_replicas))
        )
        replicated_vocab = self.table.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        lookup_results = (
            lookups.groupBy("bucket", "copy")
            .cogroup(replicated_vocab.groupBy("bucket", "copy"))
            .applyInArrow(
                partial(_lookup_word_ids, buckets),
                "asker string, bucket int, ids array<bigint>, seen array<bigint>",
            )
        )
        smoothed_total = self.tokens + UNIGRAM_SMOOTHING * (sum(self.shard_words) + 1)
        cogrouped = (
            chunks.drop("counts")
            .groupBy("chunk")
            .cogroup(lookup_results.groupBy("asker"))
        )
        return cogrouped.applyInArrow(
            partial(_encode_chunk, buckets, smoothed_total), _ENCODED_SCHEMA
        )


def _tokenize_batches(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in _rebatch_by_size(batches, chunk_bytes):
        hashes, codes, lengths = dictionary_encode_words(docs["text"])
        words = np.append(
            (hashes >> np.uint64(1) | np.uint64(1)).astype(np.int64), _END_TOKEN
        )
        tokens = np.insert(codes, np.cumsum(lengths), len(hashes))
        train_mask = np.repeat(
            docs["training"].to_numpy(zero_copy_only=False), lengths + 1
        )
        yield pa.record_batch(
            {
                "chunk": [uuid.uuid4().hex],
                **{
                    name: _to_single_list_array(docs[name])
                    for name in ("doc_id", "training")
                },
                "n_tokens": [lengths + 1],
                "train_tokens": [train_mask.sum()],
                "n_words": [len(words)],
                "words": [pack_integers(words)],
                "counts": [
                    pack_integers(np.bincount(tokens[train_mask], minlength=len(words)))
                ],
                "tokens": [pack_integers(tokens)],
            }
        )


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row that brings its size to at least ``chunk_bytes``."""
    buffered, remaining_bytes = [], chunk_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_DOCUMENT
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], chunk_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return to_list_array(values, np.array([0, len(values)]))


def _sort_by_bucket(words: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort words by bucket, and the sorted buckets. Lookups and results share this order."""
    bucket_ids = ((words >> 1) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    return order, bucket_ids[order].astype(np.int32)


def _group_words_by_bucket(chunks: DataFrame, buckets: int) -> DataFrame:
    """Return one row per chunk and bucket, with the words that hash to the bucket and their training counts."""

    def split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words, counts in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            words = unpack_integers(words)
            order, bucket_ids = _sort_by_bucket(words, buckets)
            offsets = find_run_boundaries(bucket_ids)
            yield pa.record_batch(
                {
                    "chunk": pa.repeat(chunk, len(offsets) - 1),
                    "bucket": bucket_ids[offsets[:-1]],
                    "words": to_list_array(words[order], offsets),
                    "counts": to_list_array(
                        unpack_integers(counts)[order].astype(np.int32), offsets
                    ),
                }
            )

    schema = "chunk string, bucket int, words array<bigint>, counts array<int>"
    return chunks.select("chunk", "words", "counts").mapInArrow(split_by_bucket, schema)


def _aggregate_word_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    words, counts = sum_by_key(
        (flat(batch["words"]), flat(batch["counts"])) for batch in batches
    )
    in_vocab = counts > 0
    packed_columns = {
        "words": [pack_integers(words[in_vocab])],
        "counts": [pack_integers(counts[in_vocab])],
    }
    yield pa.record_batch(
        {"bucket": pa.repeat(key[0], 1), "size": [in_vocab.sum()], **packed_columns}
    )


def _lookup_word_ids(
    buckets: int, key: tuple[pa.Scalar, ...], asked: pa.Table, known: pa.Table
) -> pa.Table:
    words, counts = (
        unpack_integers(known[name][0]) if len(known) else np.empty(0, np.int64)
        for name in ("words", "counts")
    )
    ranks = np.zeros(len(words) + 1, np.int64)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(1, len(words) + 1)
    indices = find_sorted(words, flat(asked["words"]))
    offsets = lengths_to_offsets(
        asked["words"].combine_chunks().value_lengths().to_numpy()
    )
    return pa.table(
        {
            "asker": asked["chunk"],
            "bucket": asked["bucket"],
            "ids": to_list_array(ranks[indices] * buckets + key[0].as_py(), offsets),
            "seen": to_list_array(np.append(counts, 0)[indices], offsets),
        }
    )


def _encode_chunk(
    buckets: int, smoothed_total: float, chunk: pa.Table, answers: pa.Table
) -> pa.Table:
    order, _ = _sort_by_bucket(unpack_integers(chunk["words"][0]), buckets)
    answers = answers.sort_by("bucket")
    ids = np.empty_like(order)
    counts = np.empty_like(order)
    ids[order], counts[order] = flat(answers["ids"]), flat(answers["seen"])

    tokens = unpack_integers(chunk["tokens"][0])
    doc_offsets = lengths_to_offsets(flat(chunk["n_tokens"]))[:-1]
    log_probs = np.log10((counts + UNIGRAM_SMOOTHING) / smoothed_total)
    return pa.table(
        {
            **{
                name: chunk[name]
                for name in ("chunk", "doc_id", "training", "n_tokens")
            },
            "n_known": [
                np.add.reduceat((counts > 0)[tokens], doc_offsets, dtype=np.int64)
            ],
            "unigram_score": [np.add.reduceat(log_probs[tokens], doc_offsets)],
            "ids": [pack_integers(ids[tokens])],
        }
    )
