"""Fit a hierarchical Pitman-Yor bigram model by Gibbs sampling.

Follows Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes" (ACL 2006), and uses its Chinese
restaurant process terminology. Each context word has a restaurant whose customers are the tokens that follow it,
and each distinct bigram is a dish. Every table sends one customer to the parent restaurant that all contexts share.
The parent's base distribution has an open vocabulary, so the parent has exactly one table per word.

Given the parent's word probabilities and one auxiliary gamma variable per context, the dishes are conditionally
independent. A sweep therefore samples those variables from the current table totals and then resamples every
dish's table count in parallel, which is a blocked Gibbs sampler without stale counts.

Bigrams are partitioned into a grid of *tiles* by context shard and word shard. A frequent word is spread across
a whole row and column, and a sweep exchanges only per-word totals along them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.batches import flat, to_list_array, find_run_boundaries
from dealflow.llm.packed import pack_integers, sum_by_key, unpack_integers
from dealflow.llm.seating import sample_table_counts
from dealflow.llm.word_ids import Vocabulary
from dealflow.sources.scratch import Workspace, materialize

# A tile's count per bigram, with its sums by context, by word and overall.
_TILE_COUNTS_SCHEMA = (
    "tile int, by_pair binary, by_context binary, by_word binary, total bigint"
)
# Ids of the independent random streams in a sweep.
_SHARDS, _CONTEXTS, _WORDS, _DISHES = range(4)


@dataclass(frozen=True)
class SamplingConfig:
    """Model hyperparameters and Gibbs sampler settings."""

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.75
    parent_strength: float = 100.0
    # Number of initial sweeps to discard, and of subsequent sweeps whose predictions are averaged.
    burn_in: int = 4
    samples: int = 3
    seed: int = 0
    # Approximate number of training tokens per tile, which bounds per-task memory.
    tile_tokens: int = 4_000_000

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 <= self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.samples, self.tile_tokens)
            <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths, samples and tile_tokens must be positive, and burn_in not negative"
            )


@dataclass(frozen=True)
class TileGrid:
    """Partitioning of bigrams into tiles. Within a tile, a pair id is ``context * width + word`` in shard-local ids."""

    shard_words: tuple[int, ...]
    width: int

    @property
    def shards(self) -> int:
        return len(self.shard_words)

    def place(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tile and pair id of each token in a chunk. The context of a text's first word is the end token."""
        local_ids, shard_ids = np.divmod(ids, self.shards)
        tiles = np.roll(shard_ids, 1) * self.shards + shard_ids
        return (
            tiles.astype(np.min_scalar_type(self.shards**2)),
            np.roll(local_ids, 1) * self.width + local_ids,
        )

    def amounts(
        self, tile: int, pairs: np.ndarray, counts: np.ndarray
    ) -> dict[str, object]:
        """Build a tile's row from per-bigram counts, such as customer or table counts."""
        by_context, by_word = (
            np.bincount(local_ids, counts).astype(np.int64)
            for local_ids in np.divmod(pairs, self.width)
        )
        packed_cols = {
            "by_pair": [pack_integers(counts)],
            "by_context": [pack_integers(by_context)],
            "by_word": [pack_integers(by_word)],
        }
        return {
            "tile": pa.array([tile], pa.int32()),
            **packed_cols,
            "total": [counts.sum()],
        }

    def sums(self, tile_counts: DataFrame, column: str, part_name: str) -> DataFrame:
        """Sum ``by_context`` per grid row or ``by_word`` per grid column, and replicate the totals to its tiles as a part."""

        def sum_counts(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.width, np.int64)
            for values in (
                unpack_integers(blob) for batch in batches for blob in batch[column]
            ):
                totals[: len(values)] += values
            yield pa.record_batch(
                {"first_tile": pa.repeat(key[0], 1), "data": [pack_integers(totals)]}
            )

        tile = F.col("tile")
        stride = 1 if column == "by_context" else self.shards
        first_tile = (
            tile - tile % self.shards if column == "by_context" else tile % self.shards
        )
        grouped = tile_counts.select(first_tile.alias("first_tile"), column).groupBy(
            "first_tile"
        )
        tiles = F.sequence(
            "first_tile",
            F.col("first_tile") + stride * (self.shards - 1),
            F.lit(stride),
        )
        summed = grouped.applyInArrow(sum_counts, "first_tile int, data binary")
        return to_tile_part(
            summed.withColumn("tile", F.explode(tiles)), "data", part_name
        )


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model. Its DataFrames are materialized in scratch space, with one row per tile or bucket."""

    sampling: SamplingConfig
    vocabulary: Vocabulary
    grid: TileGrid
    # The bigrams, as delta-encoded sorted pair ids, and their customer counts.
    dishes: DataFrame
    # For each sample, the table count per bigram and the total number of tables.
    seatings: tuple[DataFrame, ...]
    tables: tuple[int, ...]


def to_tile_part(df: DataFrame, column: str, part_name: str) -> DataFrame:
    """Select a packed column as ``(tile, part, data)``, the common schema for combining several DataFrames by tile."""
    return df.select(
        "tile", F.lit(part_name).alias("part"), F.col(column).alias("data")
    )


def make_part_reader(parts: pa.Table) -> Callable[[str], np.ndarray]:
    """Return a function that unpacks a tile's parts by name. A missing part is read as an empty array."""
    blobs = dict(zip(parts["part"].to_pylist(), parts["data"], strict=True))
    return lambda name: (
        unpack_integers(blobs[name]) if name in blobs else np.empty(0, np.int64)
    )


def fit_pitman_yor(
    encoded: DataFrame, vocabulary: Vocabulary, sampling: SamplingConfig
) -> PitmanYorModel:
    """Count the bigrams of all training documents in the ``encoded`` chunks, and sample their table counts."""
    grid = TileGrid(vocabulary.shard_words, vocabulary.shard_width)
    pair_counts = materialize(_aggregate_pair_counts(encoded, grid))

    # Initialize the sampler with one table per customer.
    seating = pair_counts
    shard_tables = _count_tables_per_shard(pair_counts, grid)
    samples = []
    with Workspace() as work:
        for sweep in range(sampling.burn_in + sampling.samples):
            resampled = GibbsSweep(grid, sampling, sweep, shard_tables).reseat(
                pair_counts, seating
            )
            prev_seating, seating = seating, (
                work.store(resampled)
                if sweep < sampling.burn_in
                else materialize(resampled)
            )
            if 0 < sweep <= sampling.burn_in:
                work.release(prev_seating)
            shard_tables = _count_tables_per_shard(seating, grid)
            if sweep >= sampling.burn_in:
                samples.append((seating, int(shard_tables.sum())))
    return PitmanYorModel(
        sampling, vocabulary, grid, pair_counts, *zip(*samples, strict=True)
    )


def _aggregate_pair_counts(encoded: DataFrame, grid: TileGrid) -> DataFrame:
    """Return each tile's distinct bigrams and their occurrence (customer) counts."""

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pairs, counts = sum_by_key(
            (flat(batch["pairs"]), flat(batch["counts"])) for batch in batches
        )
        deltas = pack_integers(np.diff(pairs, prepend=0))
        yield pa.record_batch(
            {**grid.amounts(key[0].as_py(), pairs, counts), "gaps": [deltas]}
        )

    chunks = encoded.select("training", "n_tokens", "ids")
    partial_counts = chunks.mapInArrow(
        partial(_count_pairs, grid), "tile int, pairs array<bigint>, counts array<int>"
    )
    return partial_counts.groupBy("tile").applyInArrow(
        merge_counts, f"{_TILE_COUNTS_SCHEMA}, gaps binary"
    )


def _count_pairs(
    grid: TileGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk and tile, with the distinct bigrams of the training documents and their counts."""
    for training, n_tokens, ids in (
        row for batch in batches for row in zip(*batch.columns, strict=True)
    ):
        train_mask = np.repeat(
            training.values.to_numpy(zero_copy_only=False), n_tokens.values.to_numpy()
        )
        tiles, pairs = (
            values[train_mask] for values in grid.place(unpack_integers(ids))
        )
        pair_order = np.argsort(pairs)
        order = pair_order[np.argsort(tiles[pair_order], kind="stable")]
        tiles, pairs = tiles[order], pairs[order]
        pair_offsets = find_run_boundaries(pairs, tiles)
        tile_offsets = find_run_boundaries(tiles[pair_offsets[:-1]])
        yield pa.record_batch(
            {
                "tile": tiles[pair_offsets[tile_offsets[:-1]]].astype(np.int32),
                "pairs": to_list_array(pairs[pair_offsets[:-1]], tile_offsets),
                "counts": to_list_array(
                    np.diff(pair_offsets).astype(np.int32), tile_offsets
                ),
            }
        )


def _count_tables_per_shard(seating: DataFrame, grid: TileGrid) -> np.ndarray:
    """Return the table count of each word shard, which equals its customer count in the parent restaurant."""
    totals = dict(seating.groupBy(F.col("tile") % grid.shards).sum("total").collect())
    return np.array([totals.get(shard, 0) for shard in range(grid.shards)])


@dataclass(frozen=True)
class GibbsSweep:
    """One Gibbs iteration. Tiles that share a shard use the same seed for it, so they sample identical values."""

    grid: TileGrid
    sampling: SamplingConfig
    number: int
    shard_tables: np.ndarray

    def reseat(self, pair_counts: DataFrame, seating: DataFrame) -> DataFrame:
        """Resample every bigram's table count, given the current ``seating``."""

        def resample_tile(parts: pa.Table) -> pa.Table:
            tile = parts["tile"][0].as_py()
            read_part = make_part_reader(parts)
            context_shard, word_shard = divmod(tile, self.grid.shards)
            context_weights = self.openness(context_shard, read_part("context_tables"))
            parent_probs = self.parent_probabilities(
                word_shard, read_part("word_tables")
            )

            pairs = np.cumsum(read_part("gaps"))
            weights = (
                context_weights[pairs // self.grid.width]
                * parent_probs[pairs % self.grid.width]
            )
            table_counts = sample_table_counts(
                read_part("customers"),
                weights,
                self.sampling.discount,
                self._stream(_DISHES, tile),
            )
            return pa.table(self.grid.amounts(tile, pairs, table_counts))

        return (
            to_tile_part(pair_counts, "gaps", "gaps")
            .union(to_tile_part(pair_counts, "by_pair", "customers"))
            .union(self.grid.sums(seating, "by_context", "context_tables"))
            .union(self.grid.sums(seating, "by_word", "word_tables"))
            .groupBy("tile")
            .applyInArrow(resample_tile, _TILE_COUNTS_SCHEMA)
        )

    def openness(self, shard: int, table_counts: np.ndarray) -> np.ndarray:
        """Sample each context's new-table weight: the discount times an auxiliary gamma variable.

        A restaurant with T tables has the factor θ(θ + d)(θ + 2d)…, the mean of (d·g)**T for a gamma variable g.
        """
        discount = self.sampling.discount
        return discount * self._stream(_CONTEXTS, shard).standard_gamma(
            self.sampling.strength / discount + table_counts
        )

    def parent_probabilities(
        self, shard: int, customer_counts: np.ndarray
    ) -> np.ndarray:
        """Sample a shard's parent probabilities with a two-stage Dirichlet draw: across shards, then within the shard."""
        discount = self.sampling.parent_discount
        shard_discounts = discount * np.array(self.grid.shard_words)
        gamma_shapes = [
            *(self.shard_tables - shard_discounts),
            self.sampling.parent_strength + shard_discounts.sum(),
        ]
        shard_masses = self._stream(_SHARDS).standard_gamma(gamma_shapes)
        word_weights = self._stream(_WORDS, shard).standard_gamma(
            np.maximum(customer_counts - discount, 0)
        )
        return word_weights * (
            shard_masses[shard] / shard_masses.sum() / word_weights.sum()
        )

    def _stream(self, stream_id: int, substream_id: int = 0) -> np.random.Generator:
        return np.random.default_rng(
            [self.sampling.seed, self.number, stream_id, substream_id]
        )
