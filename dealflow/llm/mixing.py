"""Temperature sampling: rebalance the sources of a corpus and sample a token budget using the resulting weights.

A source with share ``p`` of all tokens gets a weight proportional to ``p ** exponent``. Exponent 1 preserves the
original distribution and 0 makes it uniform. No UDFs are used, and the sources are never collected to the driver.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.llm.columns import (
    join_null_safe,
    restore_passthrough_columns,
    alias_passthrough_columns,
    words,
)
from dealflow.llm.tables import read_corpus_table
from dealflow.operators.joins import skew_aware_join
from dealflow.sources.scratch import Workspace, materialize

_BLOCK_KEY = ("source", "block")
# One aggregation evaluates every midpoint reachable in six bisection steps, so three passes give 18 bits of precision.
_BISECTION_STEPS_PER_PASS = 6
_BISECTION_PASSES = 3


@dataclass(frozen=True)
class MixtureConfig:
    """Source mixing settings. The exponent is lowered from 1 until ``entropy_share`` or ``max_epochs`` is reached."""

    # Target entropy of the weights, as a fraction of the entropy of a uniform distribution.
    entropy_share: float = 0.99
    # Maximum number of passes over any source.
    max_epochs: float = 4.0
    # Number of tokens to sample. Defaults to the corpus size.
    budget: int | None = None
    # Number of hash buckets (blocks) per source. For each source, a task processes at most this many
    # block totals, or the token counts of one block.
    blocks_per_source: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy_share <= 1:
            raise ValueError("entropy_share must be between 0 and 1")
        if self.max_epochs <= 0 or self.blocks_per_source < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "max_epochs and blocks_per_source must be positive, and the budget not negative"
            )


DEFAULT_MIXTURE_CONFIG = MixtureConfig()


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = DEFAULT_MIXTURE_CONFIG,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample ``docs`` to fill the token quota of each ``source``, returning one row per sampled document and epoch.

    ``tokens`` is a document's token count and defaults to its word count. Each source is repeated for as many full
    epochs as its quota allows. The remainder is filled with its blocks in random order, and the last block is split
    at a document boundary, so a source falls short of its quota by less than one document. The following columns
    are added, overwriting any with the same name:

    ``epoch``
        Zero-based index of the pass over the source.
    ``position``
        Sort key from about 0 to 1 that interleaves the sources evenly, with blocks reshuffled in each epoch.
    ``weight``, ``exponent``
        The source's share of the budget, and the exponent used to compute it.

    The sample depends on the seed, ids and texts, not on partitioning. Null is treated as a separate source. A null
    or negative token count is treated as 0; such rows are sampled with their block, and a source with only such rows
    is excluded. Duplicate rows each count toward the quota and are included or excluded together. Documents are
    never truncated, other columns pass through, and empty input produces empty output.
    """
    token_count = F.greatest(
        (F.size(words()) if tokens is None else tokens).cast("bigint"), F.lit(0)
    )
    with Workspace() as workspace:
        doc_sizes = _with_blocks(
            docs.select("doc_id", "text", "source", token_count.alias("tokens")), config
        )
        doc_sizes = workspace.store(doc_sizes.select(*_BLOCK_KEY, "draw", "tokens"))
        block_sizes = workspace.store(_sum_tokens(doc_sizes, *_BLOCK_KEY))
        weights = compute_temperature_weights(
            workspace.store(_sum_tokens(block_sizes, "source")), config
        )
        plan = materialize(
            _plan_sources(doc_sizes, block_sizes, weights, config.seed, workspace)
        )

    # Serialize the source as JSON to make the join key null-safe.
    join_key = F.to_json(F.struct("source"))
    keyed_docs = _with_blocks(
        alias_passthrough_columns(docs, "doc_id", "text", "source"), config
    ).withColumn("key", join_key)
    joined = skew_aware_join(
        keyed_docs,
        plan.withColumn("key", join_key).drop("source"),
        "key",
        spread_by="draw",
    )
    n_copies = F.col("whole_epochs") + F.when(
        _last_epoch_sort_key(config.seed) <= F.col("last_taken"), 1
    ).otherwise(0)
    sampled = joined.where(n_copies > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), n_copies - 1))
    )
    position = (F.col("epoch") + _epoch_shuffle_key("epoch", config.seed)) / F.col(
        "epochs"
    )
    return restore_passthrough_columns(
        sampled.withColumn("position", position),
        docs,
        "epoch",
        "position",
        "weight",
        "exponent",
    )


def compute_temperature_weights(
    sources: DataFrame, config: MixtureConfig = DEFAULT_MIXTURE_CONFIG
) -> DataFrame:
    """Add ``exponent``, ``weight``, ``quota`` (tokens to sample) and ``epochs`` to per-source token counts.

    Expects one ``(source, tokens)`` row per source. Sources without tokens are dropped. Raises ``ValueError`` if
    the budget exceeds ``max_epochs`` times the size of a non-empty corpus.
    """
    sources = sources.where(F.col("tokens") > 0)
    n_sources, total_tokens = sources.agg(
        F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))
    ).first()
    budget = total_tokens if config.budget is None else config.budget
    if n_sources and budget > config.max_epochs * total_tokens:
        raise ValueError(
            f"{total_tokens} tokens can't fill a budget of {budget} in {config.max_epochs} epochs"
        )

    share = F.col("tokens") / total_tokens
    exponent, normalizer = 1.0, 1.0
    if n_sources:
        target_entropy = config.entropy_share * math.log(n_sources)
        max_boost = config.max_epochs * total_tokens / budget if budget else math.inf
        solution = _bisect_exponent(
            sources.select(share.alias("share")), target_entropy, max_boost
        )
        exponent = solution.exponent
        normalizer = solution.scale

    weight = F.pow(share, exponent) / normalizer
    quota = F.round(weight * budget).cast("bigint")
    new_columns = {
        "exponent": F.lit(exponent),
        "weight": weight,
        "quota": quota,
        "epochs": quota / F.col("tokens"),
    }
    return sources.withColumns(new_columns)


def _bisect_exponent(shares: DataFrame, target_entropy: float, max_boost: float) -> Row:
    """Find the highest exponent that reaches ``target_entropy``, or else the lowest that stays within ``max_boost``.

    Entropy and boost (the largest upsampling factor) both decrease monotonically with the exponent, so bisection works.
    """
    low, high, steps = 0.0, 1.0, 2**_BISECTION_STEPS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        trials = _evaluate_exponents(
            shares, [low + (high - low) * step / steps for step in range(steps + 1)]
        )
        too_high = [
            trial.entropy < target_entropy and trial.boost < max_boost
            for trial in trials
        ]
        if too_high[0] or not too_high[-1]:
            return trials[0] if too_high[0] else trials[-1]
        lower_trial = trials[too_high.index(True) - 1]
        upper_trial = trials[too_high.index(True)]
        low, high = lower_trial.exponent, upper_trial.exponent
    return lower_trial if lower_trial.boost <= max_boost else upper_trial


def _evaluate_exponents(shares: DataFrame, exponents: list[float]) -> list[Row]:
    """Return the normalizer, weight entropy and largest weight-to-share ratio per exponent, sorted by exponent."""
    raw_weight = F.pow("share", "exponent")
    normalizer = F.sum(raw_weight)
    by_exponent = shares.withColumn("exponent", F.explode(F.lit(exponents))).groupBy(
        "exponent"
    )
    metrics = by_exponent.agg(
        normalizer.alias("scale"),
        (F.log(normalizer) - F.sum(raw_weight * F.log(raw_weight)) / normalizer).alias(
            "entropy"
        ),
        (F.max(raw_weight / F.col("share")) / normalizer).alias("boost"),
    )
    return sorted(metrics.collect())


def _with_blocks(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a seeded hash (``draw``) that determines each document's ``block`` and its order within that block."""
    hashed = docs.withColumn("draw", F.xxhash64(F.lit(config.seed), "doc_id", "text"))
    return hashed.withColumn("block", F.pmod("draw", F.lit(config.blocks_per_source)))


def _sum_tokens(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("tokens").alias("tokens"))


def _epoch_shuffle_key(epoch_col: str, seed: int) -> Column:
    """Return a pseudorandom sort key from 0 to 1 that permutes a source's blocks differently in each epoch."""
    return F.xxhash64(F.lit(seed), *_BLOCK_KEY, epoch_col) / 2.0**64 + 0.5


def _last_epoch_sort_key(seed: int) -> Column:
    return F.struct(
        _epoch_shuffle_key("whole_epochs", seed).alias("place"), "block", "draw"
    )


def _plan_sources(
    doc_sizes: DataFrame,
    block_sizes: DataFrame,
    weights: DataFrame,
    seed: int,
    workspace: Workspace,
) -> DataFrame:
    """Compute each source's ``whole_epochs`` and its partial epoch's inclusive cutoff (``last_taken``, null if empty).

    The cutoff is first located using block totals, then refined using the documents of the block that contains it.
    """
    quotas = weights.selectExpr(
        "source",
        "exponent",
        "weight",
        "epochs",
        "quota DIV tokens AS whole_epochs",
        "quota % tokens AS rest",
    )
    source_window = Window.partitionBy("source").orderBy(
        _epoch_shuffle_key("whole_epochs", seed), "block"
    )
    remaining_quota = F.col("rest") - (
        F.sum("tokens").over(source_window) - F.col("tokens")
    )
    candidate_blocks = workspace.store(
        join_null_safe(block_sizes, quotas, ("source",))
        .withColumn("room", remaining_quota)
        .where("room > 0")
    )
    within_quota = F.col("tokens") <= F.col("room")
    whole_blocks = candidate_blocks.where(within_quota).withColumn(
        "draw", F.lit(2**63 - 1)
    )

    block_columns = (*_BLOCK_KEY, "whole_epochs", "room")
    boundary_docs = join_null_safe(
        doc_sizes,
        candidate_blocks.where(~within_quota).select(*block_columns),
        _BLOCK_KEY,
    )
    running_tokens = F.sum("tokens").over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("draw")
    )
    selected_docs = (
        _sum_tokens(boundary_docs, *block_columns, "draw")
        .withColumn("tokens", running_tokens)
        .where(within_quota)
    )

    partial_epoch = whole_blocks.select(*selected_docs.columns).union(selected_docs)
    cutoffs = partial_epoch.groupBy("source").agg(
        F.max(_last_epoch_sort_key(seed)).alias("last_taken")
    )
    return join_null_safe(quotas.drop("rest"), cutoffs, ("source",), "left")


def query_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a corpus-sized mixture, returning one row per sampled document and epoch with its sort position."""
    mixed = mix_sources(read_corpus_table(spark, folder, "documents"))
    n_tokens = F.size(words()).cast("bigint").alias("n_tokens")
    return mixed.select(
        "doc_id", "source", n_tokens, "epoch", "position", "weight", "exponent"
    )
