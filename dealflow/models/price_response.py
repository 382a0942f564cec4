"""Estimate the effect of price on the odds of winning within each tier, controlling for lead score.

Each tier has its own unregularised logistic regression. All tiers are fitted together with Newton's method,
using one aggregation per iteration to compute every tier's gradient and Hessian.
"""

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.columns import translate
from dealflow.functions.deals import is_decided, is_won
from dealflow.models import ConvergenceError
from dealflow.operators.star import deals_with_accounts
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import read_warehouse

COEFFICIENTS = ("intercept", "price_effect", "icp_effect")

_FEATURE_COLUMNS = ["price", "fit"]
_UPPER_TRIANGLE = np.triu_indices(len(COEFFICIENTS))


def price_elasticity_fit(
    accounts: DataFrame, deals: DataFrame, max_steps: int = 200
) -> DataFrame:
    """Fit logit(P(win)) = intercept + price_effect * ln(price) + icp_effect * score / 100 for each tier.

    The coefficients are null for tiers with no unique, finite maximum likelihood estimate. Raises
    :class:`ConvergenceError` if an estimate exists but isn't reached within ``max_steps`` iterations.
    """
    priced_deals = deals.where(is_decided() & (F.col("arr_value") > 0))
    training_data = materialize(
        deals_with_accounts(accounts, priced_deals, "icp_score").select(
            "contract_tier",
            is_won().alias("won"),
            F.log("arr_value").alias("price"),
            (F.col("icp_score").cast("double") / 100).alias("fit"),
        )
    )
    # Min-max scale the features per tier to keep the fit well-conditioned when prices are nearly identical.
    extents = _get_solvable_tier_extents(training_data)
    extent = _tier_weights_column(extents)
    scaled = training_data.withColumns(
        {
            name: (F.col(name) - extent[i]) / extent[i + 2]
            for i, name in enumerate(_FEATURE_COLUMNS)
        }
    )
    scaled_weights = _maximise_likelihood(scaled, list(extents), max_steps)
    coefficients = _tier_weights_column(
        {
            tier: _unscale_weights(weights, extents[tier])
            for tier, weights in scaled_weights.items()
        }
    )
    counts = training_data.groupBy("contract_tier").agg(
        F.count("*").alias("closed_deals"), F.count_if("won").alias("won")
    )
    return counts.select(
        "*", *(coefficients[i].alias(name) for i, name in enumerate(COEFFICIENTS))
    )


def _tier_weights_column(weights: dict[str, np.ndarray]) -> Column:
    literals = {tier: F.lit(values.tolist()) for tier, values in weights.items()}
    return translate("contract_tier", literals).cast("array<double>")


def _unscale_weights(weights: np.ndarray, extent: np.ndarray) -> np.ndarray:
    minimums, ranges = extent.reshape(2, -1)
    slopes = weights[1:] / ranges
    return np.array([weights[0] - slopes @ minimums, *slopes])


@dataclass
class _NewtonOptimizer:
    """Newton's method state for one tier. Backtracks by halving any step that lowers the log-likelihood."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(COEFFICIENTS)))
    step: np.ndarray | None = None
    best: float = -np.inf
    converged: bool = False

    def advance(
        self, log_likelihood: float, gradient: list[float], hessian_upper: list[float]
    ) -> None:
        if log_likelihood < self.best - 1e-10 * abs(self.best):
            self.step = self.step / 2
            self.weights = self.weights - self.step
            return
        hessian = np.empty((len(gradient), len(gradient)))
        hessian[_UPPER_TRIANGLE] = hessian.T[_UPPER_TRIANGLE] = hessian_upper
        self.best, self.step = log_likelihood, np.linalg.lstsq(hessian, gradient)[0]
        self.weights = self.weights + self.step
        self.converged = bool((abs(self.step) <= 1e-6 * (1 + abs(self.weights))).all())


def _maximise_likelihood(
    training_data: DataFrame, tiers: list[str], max_steps: int
) -> dict[str, np.ndarray]:
    features = [F.lit(1.0), *map(F.col, _FEATURE_COLUMNS)]
    log_odds = sum(F.col("weights")[i] * feature for i, feature in enumerate(features))
    label = F.col("won").cast("int")
    eta = F.col("log_odds")
    probability = F.col("chance")
    agg_exprs = [
        F.sum(label * eta - F.greatest(eta, F.lit(0)) - F.log1p(F.exp(-F.abs(eta)))),
        F.array(*(F.sum((label - probability) * feature) for feature in features)),
        F.array(
            *(
                F.sum(probability * (1 - probability) * features[i] * features[j])
                for i, j in np.transpose(_UPPER_TRIANGLE)
            )
        ),
    ]

    optimizers = {tier: _NewtonOptimizer() for tier in tiers}
    for _ in range(max_steps):
        active_weights = {
            tier: optimizer.weights
            for tier, optimizer in optimizers.items()
            if not optimizer.converged
        }
        if not active_weights:
            break
        scored = (
            training_data.where(F.col("contract_tier").isin(*active_weights))
            .withColumn("weights", _tier_weights_column(active_weights))
            .withColumn("log_odds", log_odds)
            .withColumn("chance", 1 / (1 + F.exp(-eta)))
        )
        for tier, *aggregates in (
            scored.groupBy("contract_tier").agg(*agg_exprs).collect()
        ):
            optimizers[tier].advance(*aggregates)
    if unconverged_tiers := [
        tier for tier, optimizer in optimizers.items() if not optimizer.converged
    ]:
        raise ConvergenceError(
            f"the price response of {unconverged_tiers} still moves after {max_steps} steps"
        )
    return {tier: optimizer.weights for tier, optimizer in optimizers.items()}


def _get_solvable_tier_extents(training_data: DataFrame) -> dict[str, np.ndarray]:
    """Return both feature minimums followed by their ranges, for each tier whose likelihood has a maximum.

    The maximum exists unless wins and losses are linearly separable, including quasi-complete separation
    with points on the boundary (Albert and Anderson, 1984). Separability depends only on the convex hulls,
    so the minimum and maximum price per outcome and score suffice, and scores have low cardinality.
    """
    price_bounds = F.explode(F.array(F.min("price"), F.max("price")))
    hull_candidates = training_data.groupBy("contract_tier", "won", "fit").agg(
        price_bounds.alias("price")
    )
    extents = hull_candidates.groupBy("contract_tier").applyInPandas(
        _extent_if_not_separable, "tier string, extent array<double>"
    )
    return {row.tier: np.array(row.extent) for row in extents.collect()}


def _extent_if_not_separable(points: pd.DataFrame) -> pd.DataFrame:
    hulls = [
        _convex_hull(group[_FEATURE_COLUMNS].to_numpy())
        for _, group in points.groupby("won")
    ]
    if len(hulls) < 2 or not _polygons_overlap(*hulls):
        return pd.DataFrame()
    vertices = np.vstack(hulls)
    extent = [*vertices.min(axis=0), *np.ptp(vertices, axis=0)]
    return pd.DataFrame({"tier": [points["contract_tier"].iloc[0]], "extent": [extent]})


def _polygons_overlap(hull_a: np.ndarray, hull_b: np.ndarray) -> bool:
    """Check whether two convex polygons overlap, using the separating axis theorem. Touching doesn't count."""
    edges = np.vstack([np.roll(hull, 1, axis=0) - hull for hull in (hull_a, hull_b)])
    normals = edges[edges.any(axis=1)] @ [[0, 1], [-1, 0]]
    normals /= np.linalg.norm(normals, axis=1, keepdims=True)
    proj_a = hull_a @ normals.T
    proj_b = hull_b @ normals.T
    overlap = np.minimum(
        proj_a.max(axis=0) - proj_b.min(axis=0), proj_b.max(axis=0) - proj_a.min(axis=0)
    )
    return len(normals) > 0 and bool((overlap > 1e-13).all())


def _convex_hull(points: np.ndarray) -> np.ndarray:
    """Return the convex hull's vertices in order, using the monotone chain algorithm."""
    sorted_points = np.unique(points, axis=0).tolist()
    vertices = []
    for sweep in (sorted_points, sorted_points[::-1]):
        chain = []
        for x, y in sweep:
            while len(chain) > 1:
                (ax, ay), (bx, by) = chain[-2:]
                if (bx - ax) * (y - ay) > (by - ay) * (x - ax):
                    break
                chain.pop()
            chain.append((x, y))
        vertices += chain[:-1]
    return np.array(vertices or sorted_points)


def query_price_elasticity_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of price on the odds of winning per tier, controlling for lead score."""
    return price_elasticity_fit(*read_warehouse(spark, folder))
