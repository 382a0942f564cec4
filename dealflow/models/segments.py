"""Segment accounts with k-means clustering on company size, ICP score and won ARR.

Clusters are initialised from the existing sales segments (score band by customer status), so the result is
deterministic and can only improve on them. The algorithm is implemented as a loop of aggregations because
Spark's KMeans doesn't accept initial centroids.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.brackets import ICP_BANDS, icp_band
from dealflow.functions.columns import translate
from dealflow.functions.deals import is_won
from dealflow.functions.exact import MONEY_TYPE, coalesce_zero
from dealflow.models import ConvergenceError
from dealflow.operators.star import accounts_with_deal_metrics
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import read_warehouse

NUM_SEGMENTS = 2 * len(ICP_BANDS)

_FEATURE_COLUMNS = ("size", "fit", "revenue")
# Round means to this precision, since further digits depend on floating-point summation order.
_DECIMAL_PLACES = 11


def segment_accounts(
    accounts: DataFrame,
    deals: DataFrame,
    tolerance: float = 0.01,
    max_passes: int = 100,
) -> DataFrame:
    """Assign each account to one of six segments, iterating until the reassigned fraction is at most ``tolerance``.

    Raises :class:`ConvergenceError` if this takes more than ``max_passes`` iterations.
    """
    points = _standardise_features(_build_features(accounts, deals))
    band_index = translate(icp_band(), {label: i for i, label in enumerate(ICP_BANDS)})
    segment = 2 * band_index + (F.col("won_arr") > 0).cast("int")

    centroids, _ = _compute_centroids(points, segment, segment)
    if not centroids:
        return points.select("lead_id", "won_arr", segment.alias("segment"))
    for _ in range(max_passes):
        added_centroids = (
            _find_farthest_point(points, centroids)
            if len(centroids) < NUM_SEGMENTS
            else []
        )
        nearest_segment = _nearest_centroid([*centroids, *added_centroids])
        centroids, reassigned_fraction = _compute_centroids(
            points, nearest_segment, segment
        )
        if reassigned_fraction <= tolerance and not added_centroids:
            return points.select("lead_id", "won_arr", segment.alias("segment"))
        segment = nearest_segment
    raise ConvergenceError(f"the segments still change after {max_passes} passes")


def _build_features(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    accounts_with_arr = accounts_with_deal_metrics(
        accounts, deals.where(is_won()), won_arr=F.sum("arr_value")
    )
    size, score, revenue = (
        F.greatest(name, F.lit(0.0))
        for name in ("employee_count", "icp_score", "won_arr")
    )
    points = accounts_with_arr.select(
        "lead_id",
        "icp_score",
        coalesce_zero("won_arr", MONEY_TYPE),
        F.log1p(size),
        score,
        F.log1p(revenue),
    )
    return materialize(
        points.toDF("lead_id", "icp_score", "won_arr", *_FEATURE_COLUMNS)
    )


def _standardise_features(points: DataFrame) -> DataFrame:
    feature_stats = points.agg(
        *(
            F.array(
                F.round(F.avg(name), _DECIMAL_PLACES),
                F.round(F.stddev_pop(name), _DECIMAL_PLACES),
            )
            for name in _FEATURE_COLUMNS
        )
    )
    scaled_cols = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(
            _FEATURE_COLUMNS, feature_stats.first(), strict=True
        )
    ]
    return points.withColumns(dict(zip(_FEATURE_COLUMNS, scaled_cols, strict=True)))


def _compute_centroids(
    points: DataFrame, segment: Column, previous_segment: Column
) -> tuple[list[list[float]], float]:
    """Return the centroid of each non-empty segment and the fraction of points that were reassigned."""
    assignments = points.select(
        *_FEATURE_COLUMNS, segment.alias("segment"), previous_segment.alias("previous")
    )
    segment_stats = assignments.groupBy("segment").agg(
        F.array(*map(F.avg, _FEATURE_COLUMNS)).alias("mean"),
        F.count("*").alias("points"),
        F.count_if(F.col("segment") != F.col("previous")).alias("moved"),
    )
    rows = sorted(segment_stats.collect())
    reassigned_fraction = sum(row.moved for row in rows) / max(
        1, sum(row.points for row in rows)
    )
    return [
        np.round(row.mean, _DECIMAL_PLACES).tolist() for row in rows
    ], reassigned_fraction


def _squared_distances(centroids: list[list[float]]) -> Column:
    """Return an array column with the squared Euclidean distance to each centroid."""

    def build_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(_FEATURE_COLUMNS, centroid, strict=True)
        )

    return F.expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _find_farthest_point(
    points: DataFrame, centroids: list[list[float]]
) -> list[list[float]]:
    """Return a list with the farthest point, to seed an empty segment, or ``[]`` if all points lie on centroids."""
    distances = points.select(
        F.array_min(_squared_distances(centroids)).alias("distance"), *_FEATURE_COLUMNS
    )
    candidates = distances.where(F.sqrt("distance") > 10**-_DECIMAL_PLACES)
    return [
        list(row[1:])
        for row in candidates.orderBy(F.desc("distance"), *_FEATURE_COLUMNS).take(1)
    ]


def query_segment_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into six segments by company size, ICP score and won ARR."""
    return segment_accounts(*read_warehouse(spark, folder))
