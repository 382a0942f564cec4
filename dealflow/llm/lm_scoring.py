"""Score documents with a hierarchical Pitman-Yor language model trained on the corpus itself.

In Chinese restaurant process terms, a token's probability is the mean over the sampled seating arrangements of

    P(word | context) = (customers - d * tables + (theta + d * context_tables) * P(word)) / (theta + context_customers)

where ``P(word)`` is the same formula for the parent restaurant. The parent distributes its remaining mass uniformly
over the vocabulary and one out-of-vocabulary class, so probabilities sum to 1 in every context.

Tokens are shuffled to their model tile, scored, and aggregated per document. Hot tiles are replicated in proportion
to their token count to handle skew, so task size does not grow with the corpus.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.batches import (
    find_sorted,
    flat,
    to_list_array,
    lengths_to_offsets,
    find_run_boundaries,
)
from dealflow.llm.packed import unpack_integers
from dealflow.llm.pitman_yor import (
    TileGrid,
    PitmanYorModel,
    SamplingConfig,
    to_tile_part,
    fit_pitman_yor,
    make_part_reader,
)
from dealflow.llm.tables import read_corpus_table
from dealflow.llm.word_ids import Vocabulary, tokenize
from dealflow.session import eager_shuffle_cleanup
from dealflow.sources.scratch import Workspace, materialize

DEFAULT_SAMPLING_CONFIG = SamplingConfig()
TOKENS_PER_GROUP = 1_500_000

# Number of hottest tiles that get their own replica count. All other tiles use the smallest of those counts.
_MAX_HOT_TILES = 100_000
_TOKENS_PER_BATCH = 2**18
_DOCUMENT_COLUMNS = ("doc_id", "training", "n_tokens", "n_known", "unigram_score")
_SCORE_SCHEMA = "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"


def fit_and_score(
    docs: DataFrame,
    training: Column,
    sampling: SamplingConfig = DEFAULT_SAMPLING_CONFIG,
) -> tuple[PitmanYorModel, DataFrame]:
    """Fit a model on the rows where ``training`` is true, then score every row as in :func:`score_documents`.

    Training rows are not deduplicated. If there are no training rows, every score is 0.
    """
    with eager_shuffle_cleanup(docs.sparkSession), Workspace() as workspace:
        chunks = workspace.store(tokenize(docs, training))
        vocabulary = Vocabulary.count(chunks, sampling.tile_tokens)
        encoded = workspace.store(vocabulary.encode(chunks))
        workspace.release(chunks)
        model = fit_pitman_yor(encoded, vocabulary, sampling)
        return model, materialize(_score(encoded, model))


def score_documents(docs: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Score every input row, including those with null or duplicate ids. Only ``doc_id`` and ``text`` are read.

    Each text is tokenized into words, with A-Z lowercased, plus an end token; a null or empty text has only the
    end token. ``n_known`` counts how many of the ``n_tokens`` were seen in training. ``score`` is the text's log10
    probability, ``perplexity`` is its per-token perplexity, and ``unigram_score`` is a unigram baseline with
    add-half smoothing. Texts longer than a chunk are scored in full, and empty input produces empty output.
    """
    with eager_shuffle_cleanup(docs.sparkSession), Workspace() as workspace:
        encoded = workspace.store(
            model.vocabulary.encode(workspace.store(tokenize(docs, F.lit(False))))
        )
        return materialize(_score(encoded, model))


def _score(encoded: DataFrame, model: PitmanYorModel) -> DataFrame:
    grid = model.grid
    assign_replicas = _make_replica_assigner(encoded, model.grid)
    visits = encoded.select("chunk", "n_tokens", "ids").mapInArrow(
        partial(_group_tokens_by_tile, grid),
        "asker string, tile int, pairs array<bigint>, rows array<int>, runs array<int>",
    )
    visits = assign_replicas(visits, F.pmod(F.hash("asker"), "copies"))

    parts = [
        to_tile_part(model.dishes, "gaps", "gaps"),
        to_tile_part(model.dishes, "by_pair", "customers"),
        grid.sums(model.dishes, "by_context", "context_customers"),
    ]
    for sample, seating in enumerate(model.seatings):
        parts.append(to_tile_part(seating, "by_pair", f"tables {sample}"))
        parts.append(grid.sums(seating, "by_context", f"context_tables {sample}"))
        parts.append(grid.sums(seating, "by_word", f"word_tables {sample}"))
    tiles = assign_replicas(
        reduce(DataFrame.union, parts),
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)),
    )

    score_tile = partial(_score_tile, grid, model.sampling, model.tables)
    cogrouped = visits.groupBy("tile", "copy").cogroup(tiles.groupBy("tile", "copy"))
    partial_scores = cogrouped.applyInArrow(
        score_tile, "asker string, tile int, rows array<int>, sums array<double>"
    )
    docs_by_chunk = encoded.select("chunk", *_DOCUMENT_COLUMNS).groupBy("chunk")
    scores = docs_by_chunk.cogroup(partial_scores.groupBy("asker")).applyInArrow(
        _sum_document_scores, _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _make_replica_assigner(
    encoded: DataFrame, grid: TileGrid
) -> Callable[[DataFrame, Column], DataFrame]:
    """Return a function that adds a replica id (``copy``) derived from each tile's replica count (``copies``)."""

    def count_tile_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packed_ids in (cell for batch in batches for cell in batch["ids"]):
            counts = np.bincount(grid.place(unpack_integers(packed_ids))[0])
            yield pa.record_batch(
                {
                    "tile": np.flatnonzero(counts).astype(np.int32),
                    "tokens": counts[counts > 0],
                }
            )

    by_tile = (
        encoded.select("ids")
        .mapInArrow(count_tile_tokens, "tile int, tokens bigint")
        .groupBy("tile")
    )
    replica_counts = by_tile.agg(
        F.ceil(F.sum("tokens") / TOKENS_PER_GROUP).cast("int").alias("copies")
    )
    hot_tiles = materialize(
        replica_counts.orderBy(F.desc("copies")).limit(_MAX_HOT_TILES)
    )
    default_replica_count = hot_tiles.agg(F.min("copies")).first()[0] or 1

    def assign_replicas(df: DataFrame, replica_id: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_tiles), "tile", "left").fillna(
            {"copies": default_replica_count}
        )
        return joined.withColumn("copy", replica_id).drop("copies")

    return assign_replicas


def _group_tokens_by_tile(
    grid: TileGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the context-word pairs per chunk and tile. ``rows`` and ``runs`` run-length encode their document index."""
    for chunk, n_tokens, packed_ids in (
        row for batch in batches for row in zip(*batch.columns, strict=True)
    ):
        tiles, pairs = grid.place(unpack_integers(packed_ids))
        order = np.argsort(tiles, kind="stable")
        tiles = tiles[order]
        doc_indices = np.arange(len(n_tokens), dtype=np.int32).repeat(
            n_tokens.values.to_numpy()
        )[order]
        run_offsets = find_run_boundaries(doc_indices, tiles)
        tile_offsets = find_run_boundaries(tiles[run_offsets[:-1]])
        yield pa.record_batch(
            {
                "asker": pa.repeat(chunk, len(tile_offsets) - 1),
                "tile": tiles[run_offsets[tile_offsets[:-1]]].astype(np.int32),
                "pairs": to_list_array(pairs[order], run_offsets[tile_offsets]),
                "rows": to_list_array(doc_indices[run_offsets[:-1]], tile_offsets),
                "runs": to_list_array(
                    np.diff(run_offsets).astype(np.int32), tile_offsets
                ),
            }
        )


def _score_tile(
    grid: TileGrid,
    sampling: SamplingConfig,
    all_tables: tuple[int, ...],
    visits: pa.Table,
    parts: pa.Table,
) -> pa.Table:
    """Score the tokens in each row of ``visits`` and sum their log10 probabilities per document."""
    predict = _make_predictor(grid, sampling, all_tables, make_part_reader(parts))
    pairs = flat(visits["pairs"])
    order = np.argsort(pairs)
    log_probs = np.empty(len(pairs))
    for start in range(0, len(pairs), _TOKENS_PER_BATCH):
        batch_indices = order[start : start + _TOKENS_PER_BATCH]
        log_probs[batch_indices] = np.log10(predict(pairs[batch_indices]))
    partial_scores = np.add.reduceat(
        log_probs, lengths_to_offsets(flat(visits["runs"]))[:-1]
    )
    offsets = lengths_to_offsets(
        visits["runs"].combine_chunks().value_lengths().to_numpy()
    )
    return visits.select(["asker", "tile", "rows"]).append_column(
        "sums", to_list_array(partial_scores, offsets)
    )


def _make_predictor(
    grid: TileGrid,
    sampling: SamplingConfig,
    all_tables: tuple[int, ...],
    read_part: Callable[[str], np.ndarray],
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping a tile's context-word pairs to predictive probabilities, averaged over samples."""

    def read_padded_counts(name: str) -> np.ndarray:
        totals = read_part(name)
        return np.pad(totals, (0, grid.width - len(totals))).astype(
            np.min_scalar_type(totals.max(initial=0))
        )

    samples = range(len(all_tables))
    n_words = sum(grid.shard_words)
    known_pairs = np.cumsum(read_part("gaps"))
    mean_tables = sum(read_part(f"tables {sample}") for sample in samples) / len(
        samples
    )
    discounted_counts = np.append(
        read_part("customers") - sampling.discount * mean_tables, 0
    )
    context_customers = read_padded_counts("context_customers")
    context_tables, word_tables = (
        [read_padded_counts(f"{axis}_tables {n}") for n in samples]
        for axis in ("context", "word")
    )
    base_mass = (sampling.parent_strength + sampling.parent_discount * n_words) / (
        n_words + 1
    )

    def predict(pairs: np.ndarray) -> np.ndarray:
        contexts, words = np.divmod(pairs, grid.width)
        backoff_mass = np.zeros(len(pairs))
        for sample in samples:
            parent_mass = (
                np.maximum(
                    word_tables[sample][words] - float(sampling.parent_discount), 0
                )
                + base_mass
            )
            parent_prob = parent_mass / (sampling.parent_strength + all_tables[sample])
            backoff_mass += (
                sampling.strength + sampling.discount * context_tables[sample][contexts]
            ) * parent_prob
        mass = discounted_counts[find_sorted(known_pairs, pairs)] + backoff_mass / len(
            samples
        )
        return mass / (float(sampling.strength) + context_customers[contexts])

    return predict


def _sum_document_scores(chunk: pa.Table, sums: pa.Table) -> pa.Table:
    """Return one row per document in the chunk, with its partial scores summed across tiles."""
    doc_columns = {name: chunk[name][0].values for name in _DOCUMENT_COLUMNS}
    sums = sums.sort_by("tile")
    return pa.table(
        {**doc_columns, "score": np.bincount(flat(sums["rows"]), flat(sums["sums"]))}
    )


def query_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on an 80/20 train/holdout split and return the log probability of every document."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model, scores = fit_and_score(
        read_corpus_table(spark, folder, "documents"), training=~is_held_out
    )
    return scores.select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )
