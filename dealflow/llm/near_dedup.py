"""Near-duplicate document detection with locality-sensitive hashing (LSH).

1. Documents with the same shingle set are deduplicated into one *node*, so exact duplicates add no further work.
2. Nodes that share a band of their min-max signatures are candidates. The most central node of each LSH bucket
   is its *pivot*, and all buckets with the same pivot form a *star*. Each node is compared with its pivots only.
3. If a star still spans several groups, the remaining cross-group comparisons are run too. Nodes that provably
   can't match anything outside their group are pruned first, which eliminates documents that merely share a
   passage.

Every edge is verified on the full shingle sets. Large stars are partitioned into tiles of bounded size, and a tile
emits only edges that connect two groups, never all of its similar pairs.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    to_record_batches,
)
from dealflow.llm.columns import (
    DOCUMENT_KEY,
    join_null_safe,
    select_keyed_texts,
    restore_passthrough_columns,
    alias_passthrough_columns,
    with_row_hash,
)
from dealflow.llm.shingles import MinMaxHasher, SimilarityConfig, iter_shingle_sets
from dealflow.llm.tables import read_corpus_table
from dealflow.operators.components import connected_components
from dealflow.operators.joins import skew_aware_join
from dealflow.session import eager_shuffle_cleanup
from dealflow.sources.scratch import Workspace, materialize

DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()
# Approximate number of shingles on each side of a tile.
TILE_SHINGLES = 200_000

_TILE_KEY = ("pivot", "probe_block", "target_block")
_SKETCH_SCHEMA = "doc_id bigint, row_hash bigint, n_shingles bigint, set_hash binary, bands array<bigint>"


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Group near duplicates, returning one ``(doc_id, row_hash, n_shingles, component_id, kept)`` row per input row.

    Texts are compared by their distinct shingles: word n-grams split on ASCII whitespace, with A-Z lowercased.
    ``component_id`` is the lowest ``doc_id`` in the connected component, and ``kept`` flags that document.

    A text that is null or has no words matches nothing. Duplicate rows get the same result. Rows that share
    only their id are separate documents, of which at most one is kept per group. A null id sorts last, so it
    represents a group only if that group has no other id. Texts are never truncated, other columns are ignored,
    and empty input produces empty output.
    """
    with eager_shuffle_cleanup(docs.sparkSession), Workspace() as work:
        texts = limit_arrow_batch_size(select_keyed_texts(docs))
        sketches = work.store(
            texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
        )
        nodes = work.store(_deduplicate_shingle_sets(sketches))
        stars = work.store(_stars(nodes, work))
        sets = work.store(
            _recompute_shingle_sets(
                texts, nodes.join(stars, "node", "left_semi"), similarity
            )
        )

        singletons = stars.withColumn("group", F.col("node"))
        is_pivot = F.col("node") == F.col("pivot")
        groups = connected_components(
            _confirmed_links(
                singletons.withColumn("probes", is_pivot), sets, similarity, work
            )
        )
        members = _relabel_groups(singletons.where(~is_pivot), groups)
        merges = connected_components(
            _confirmed_links(
                _find_pending_comparisons(members, sets, similarity, work),
                sets,
                similarity,
                work,
            )
        )
        work.release(sets)

        labelled = nodes.select(
            "set_hash", "first", "node", F.col("node").alias("group")
        )
        return materialize(
            _assign_document_components(
                sketches,
                work.store(_relabel_groups(_relabel_groups(labelled, groups), merges)),
                work,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicate_groups` keeps, deduplicated and with all columns.

    The input is joined only against the keys of rows being dropped, and only duplicate rows are aggregated.
    """
    key_counts = (
        find_near_duplicate_groups(docs, similarity)
        .groupBy(*DOCUMENT_KEY, "kept")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.where("NOT kept OR count > 1").drop("count")
    )
    kept_duplicate_keys = materialize(duplicate_keys.where("kept").drop("kept"))

    rows = with_row_hash(alias_passthrough_columns(docs, "doc_id", "text"))
    unique_rows = join_null_safe(rows, duplicate_keys, DOCUMENT_KEY, "left_anti")
    deduplicated_rows = join_null_safe(
        rows, kept_duplicate_keys, DOCUMENT_KEY, "left_semi"
    ).dropDuplicates(list(DOCUMENT_KEY))
    return restore_passthrough_columns(unique_rows.union(deduplicated_rows), docs)


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = MinMaxHasher(similarity)
    for batch in filter(len, batches):
        sketches = (
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                hasher.band_keys(shingles),
            )
            for shingles in iter_shingle_sets(batch["text"], similarity.shingle_words)
        )
        columns = dict(
            zip(
                ("n_shingles", "set_hash", "bands"),
                zip(*sketches, strict=True),
                strict=True,
            )
        )
        yield pa.record_batch({name: batch[name] for name in DOCUMENT_KEY} | columns)


def _document_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty shingle set with its ``first`` document and a ``node`` id."""
    by_set = sketches.where("n_shingles > 0").groupBy("set_hash", "n_shingles")
    nodes = by_set.agg(
        F.min(_document_sort_key()).alias("first"), F.any_value("bands").alias("bands")
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _stars(nodes: DataFrame, work: Workspace) -> DataFrame:
    """Return ``(pivot, node, n_shingles)`` for every node in a multi-node LSH bucket, including the pivot.

    A node's centrality is the total size of its buckets. Among edited copies of a text, the least edited one is
    the most central: it matches most of the others, so they end up in a single star.
    """
    buckets = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    bucket_sizes = work.store(buckets.groupBy("bucket").count().where("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = work.store(
        skew_aware_join(buckets, bucket_sizes, "bucket", spread_by="node").withColumn(
            "centrality", centrality
        )
    )
    pivot = F.min_by("node", F.struct(-F.col("centrality"), "node")).alias("pivot")
    pivots = work.store(members.groupBy("bucket").agg(pivot))
    return (
        skew_aware_join(members, pivots, "bucket", spread_by="node")
        .select("pivot", "node", "n_shingles")
        .distinct()
    )


def _recompute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute ``(node, shingles)`` from the text, as storing every set would take more space than the corpus."""

    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = iter_shingle_sets(batch, similarity.shingle_words)
            yield pa.array(
                [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
            )

    matched_texts = join_null_safe(
        texts, nodes.select("node", "first.doc_id", "first.row_hash"), DOCUMENT_KEY
    )
    node_texts = matched_texts.select("node", "text").dropDuplicates(["node"])
    return node_texts.select(
        "node", F.arrow_udf(compute_shingles, "array<bigint>")("text").alias("shingles")
    )


def _relabel_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each node's ``group`` with that group's connected component, if it has one."""
    labelled = skew_aware_join(
        rows,
        components.toDF("group", "component"),
        "group",
        spread_by="node",
        how="left",
    )
    return labelled.withColumn("group", F.coalesce("component", "group")).drop(
        "component"
    )


def _filter_multi_group_keys(rows: DataFrame, key: str, work: Workspace) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one ``group``."""
    key_flags = rows.groupBy(key).agg(
        (F.min("group") < F.max("group")).alias("several")
    )
    return skew_aware_join(
        rows,
        work.store(key_flags.where("several").select(key)),
        key,
        spread_by="node",
        how="left_semi",
    )


def _find_pending_comparisons(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Return each star's remaining candidates: all as targets, and those outside its largest group also as ``probes``.

    A node's overlap with any one candidate is bounded by its overlap with all other groups combined. If that bound
    misses the similarity threshold even against a star's smallest candidate, the node is pruned from that star.
    """
    unresolved = work.store(
        _filter_multi_group_keys(work.store(members), "pivot", work)
    )
    node_sets = sets.join(
        unresolved.select("node", "group", "n_shingles").distinct(), "node"
    )
    shingles = work.store(node_sets).select(
        "node", "group", "n_shingles", F.explode("shingles").alias("shingle")
    )
    overlap_counts = (
        _filter_multi_group_keys(shingles, "shingle", work)
        .groupBy("node", "n_shingles")
        .count()
    )
    eligible_nodes = overlap_counts.where(
        100 * F.col("count") >= similarity.percent * F.col("n_shingles")
    )
    candidates = work.store(
        unresolved.join(eligible_nodes.select("node", "count"), "node")
    )
    min_set_sizes = work.store(
        candidates.groupBy("pivot").agg(F.min("n_shingles").alias("smallest"))
    )
    min_union_size = F.col("n_shingles") + F.col("smallest") - F.col("count")
    with_min_size = skew_aware_join(
        candidates, min_set_sizes, "pivot", spread_by="node"
    )
    targets = work.store(
        with_min_size.where(
            100 * F.col("count") >= similarity.percent * min_union_size
        ).select(*members.columns)
    )

    group_sizes = targets.groupBy("pivot", "group").count()
    star_stats = group_sizes.groupBy("pivot").agg(
        F.max_by("group", "count").alias("largest"), F.count("*").alias("groups")
    )
    multi_group_targets = skew_aware_join(
        targets, work.store(star_stats.where("groups > 1")), "pivot", spread_by="node"
    )
    probe_flags = F.when(F.col("group") == F.col("largest"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    return work.store(
        multi_group_targets.select(
            *targets.columns, F.explode(probe_flags).alias("probes")
        )
    )


def _confirmed_links(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Compare each star's ``probes`` with its other members and return verified edges between their groups."""
    is_probe = F.col("probes")

    def count_blocks(is_on_side: Column) -> Column:
        return F.ceil(F.sum(F.when(is_on_side, F.col("n_shingles"))) / TILE_SHINGLES)

    def assign_blocks(is_on_side: Column, block_count_col: str) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("node"), block_count_col))
        return F.explode(
            F.when(is_on_side, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(block_count_col) - 1)
            )
        )

    grids = members.groupBy("pivot").agg(
        count_blocks(is_probe).alias("height"), count_blocks(~is_probe).alias("width")
    )
    member_sets = skew_aware_join(
        members, work.store(grids), "pivot", spread_by="node"
    ).join(sets, "node")
    tiled = member_sets.withColumn("probe_block", assign_blocks(is_probe, "height"))
    tiled = tiled.withColumn("target_block", assign_blocks(~is_probe, "width")).select(
        *_TILE_KEY, "probes", "group", "shingles"
    )
    sorted_tiles = tiled.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "probes"
    )
    return sorted_tiles.mapInArrow(
        partial(_link_tiles, similarity.percent), "a bigint, b bigint"
    )


def _link_tiles(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            sets = (entry.values.to_numpy() for entry in batch["shingles"])
            yield from zip(
                *(batch[name].to_pylist() for name in (*_TILE_KEY, "probes", "group")),
                sets,
                strict=True,
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile_rows in groupby(
            iter_rows(), key=itemgetter(*range(len(_TILE_KEY)))
        ):
            *_, probe_flags, groups, sets = zip(*tile_rows, strict=True)
            yield from _find_spanning_links(
                np.array(groups), sets, probe_flags.count(False), percent
            )

    return to_record_batches(
        iter_edges(), pa.schema({"a": pa.int64(), "b": pa.int64()})
    )


def _find_spanning_links(
    groups: np.ndarray, sets: Sequence[np.ndarray], targets: int, percent: int
) -> Iterator[tuple[int, int]]:
    """Compare the first ``targets`` sets with the rest by Jaccard similarity, yielding edges between unconnected groups."""
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = lengths_to_offsets(sizes)
    codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    for probe in range(targets, len(sets)):
        in_other_group = groups[:targets] != groups[probe]
        if not in_other_group.any():
            continue
        in_probe = np.zeros(len(codes), bool)
        in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
        overlaps = np.add.reduceat(
            in_probe.take(codes[: offsets[targets]]), offsets[:targets], dtype=np.int64
        )
        is_similar = 100 * overlaps >= percent * (
            sizes[:targets] + sizes[probe] - overlaps
        )
        matched_groups = list(
            set(groups[:targets][is_similar & in_other_group].tolist())
        )
        yield from ((int(groups[probe]), group) for group in matched_groups)
        groups[np.isin(groups, matched_groups)] = groups[probe]


def _assign_document_components(
    sketches: DataFrame, nodes: DataFrame, work: Workspace
) -> DataFrame:
    """Label every document with the id of its group's first document, and flag that representative as ``kept``."""
    representatives = work.store(
        nodes.groupBy("group").agg(F.min("first").alias("leader"))
    )
    labelled = skew_aware_join(
        nodes.select("set_hash", "node", "group"),
        representatives,
        "group",
        spread_by="node",
    )
    documents = sketches.drop("bands")
    documents = skew_aware_join(
        documents,
        labelled.select("set_hash", "leader"),
        "set_hash",
        spread_by="row_hash",
        how="left",
    )
    representative = F.coalesce("leader", _document_sort_key())
    result_cols = (
        representative["doc_id"].alias("component_id"),
        (representative == _document_sort_key()).alias("kept"),
    )
    return documents.select(*DOCUMENT_KEY, "n_shingles", *result_cols)


def query_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document with its near-duplicate group and whether it is the one to keep."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    ).drop("row_hash")
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
