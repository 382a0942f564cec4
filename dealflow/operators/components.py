"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
merges every node into its lowest-ranked neighbour under a random ordering, which removes a constant fraction
of the nodes regardless of graph topology. A path of n edges takes about log n iterations, each on less data
than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.operators.joins import skew_aware_join
from dealflow.sources.scratch import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for the graph with undirected edges ``(a, b)``.

    Each component is labelled with one of its own nodes. Nodes that have only self-loops are excluded.
    """
    with Workspace() as workspace:
        edges = workspace.store(_deduplicate_edges(edges))
        leader_maps = []
        while not edges.isEmpty():
            # Two iterations with the same ordering collapse a star graph of any size.
            leader_maps.append(
                workspace.store(_choose_leaders(edges, order=len(leader_maps) // 2))
            )
            contracted = workspace.store(_contract_edges(edges, leader_maps[-1]))
            workspace.release(edges)
            edges = contracted

        labels = leader_maps.pop() if leader_maps else edges.toDF("node", "leader")
        while len(leader_maps) > 1:
            leaders, later_labels = leader_maps.pop(), labels
            labels = workspace.store(_resolve_leaders(leaders, later_labels))
            workspace.release(leaders, later_labels)
        return materialize(
            (_resolve_leaders(leader_maps[0], labels) if leader_maps else labels).toDF(
                "node", "component"
            )
        )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and keep one edge per unordered pair of nodes."""
    without_loops = edges.where(F.col("a") != F.col("b"))
    return without_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, order: int) -> DataFrame:
    """Assign each node a leader: the lowest-ranked node among itself and its neighbours.

    Order 0 ranks by node id, so a group directly connected to its smallest node converges in one iteration.
    """

    def sort_key(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(order), endpoint) if order else F.lit(0)
        return F.struct(rank.alias("draw"), F.col(endpoint).alias("node"))

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    joined = skew_aware_join(edges, leaders.toDF("a", "leader_a"), "a", spread_by="b")
    joined = skew_aware_join(
        joined, leaders.toDF("b", "leader_b"), "b", spread_by="a", keys_like=edges
    )
    return _deduplicate_edges(joined.select("leader_a", "leader_b").toDF("a", "b"))


def _resolve_leaders(leaders: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Replace each node's leader with that leader's label from later iterations, if any."""
    joined = skew_aware_join(
        leaders,
        later_labels.toDF("leader", "last"),
        "leader",
        spread_by="node",
        how="left",
    )
    return joined.select("node", F.coalesce("last", "leader").alias("leader"))
