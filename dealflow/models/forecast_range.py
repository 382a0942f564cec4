"""Forecast P10, P50 and P90 of the ARR to be won from open deals, using Monte Carlo simulation.

Won ARR is a weighted sum of independent Bernoulli variables. It is approximately normal for many similar
deals, but not when a few large deals dominate. Deals are therefore bucketed by price magnitude. As many of
the lowest buckets as the Berry-Esseen bound allows are approximated by one normal variable, and only the
remaining deals are simulated individually. The simulated fraction shrinks as the table grows.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.functions.columns import clamp
from dealflow.functions.deals import is_decided
from dealflow.operators.joins import skew_aware_join
from dealflow.session import shuffle_partitions
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import read_table

FORECAST_QUANTILES = {"p10_arr": 0.1, "p50_arr": 0.5, "p90_arr": 0.9}

# Maximum CDF error of the normal approximation. Sampling error has the same bound at four standard errors.
MAX_NORMAL_APPROX_ERROR = 0.01
NUM_SCENARIOS = 40_000

_BERRY_ESSEEN_CONSTANT = 0.56
# Sentinel magnitude for deals with zero ARR or a win probability of 0 or 1, which never need sampling.
_CERTAIN = -1
_DEALS_PER_TASK = 1_000


def forecast_arr_range(deals: DataFrame, seed: int = 0) -> DataFrame:
    """Return the mean, standard deviation and quantiles of forecast ARR, per tier and overall (null tier)."""
    open_deals = _expand_open_deals_by_scope(deals)
    moments = materialize(_compute_moments(open_deals))
    partial_totals = _normal_scenarios(moments, seed).unionByName(
        _sampled_scenarios(open_deals, moments, seed)
    )
    scenario_totals = partial_totals.groupBy("contract_tier", "scenario").agg(
        F.sum("cents").alias("cents")
    )
    quantiles = scenario_totals.groupBy(_scope_join_key()).agg(
        F.percentile("cents", list(FORECAST_QUANTILES.values())).alias("cases")
    )
    return moments.join(quantiles, "scope").select(
        "scope.contract_tier",
        "open_deals",
        F.col("mean").cast("double").alias("expected_arr"),
        F.sqrt("variance").alias("stddev_arr"),
        *(
            (F.col("cases")[i] / 100).alias(name)
            for i, name in enumerate(FORECAST_QUANTILES)
        ),
    )


def _scope_join_key() -> Column:
    """Wrap the tier in a struct to get a null-safe join key, since the overall total has a null tier."""
    return F.struct("contract_tier").alias("scope")


def _expand_open_deals_by_scope(deals: DataFrame) -> DataFrame:
    """Explode each open deal into two rows: one for its tier and one for the overall total."""
    open_deals = deals.where(~is_decided()).select(
        "deal_id",
        "arr_value",
        (F.col("arr_value") * 100).cast("bigint").alias("cents"),
        clamp("win_probability", 0, 1).cast("decimal(4,3)").alias("chance"),
        F.explode(F.array("contract_tier", F.lit(None))).alias("contract_tier"),
    )
    is_certain = (F.col("cents") == 0) | F.col("chance").isin(0, 1)
    magnitude = F.when(is_certain, _CERTAIN).otherwise(F.floor(F.log2(F.abs("cents"))))
    return open_deals.select("*", _scope_join_key(), magnitude.alias("magnitude"))


def _compute_moments(open_deals: DataFrame) -> DataFrame:
    """Compute exact ARR moments per scope, for all deals and for those covered by the normal approximation."""
    price = F.col("arr_value")
    probability = F.col("chance")
    variance = price * price * (probability * (1 - probability))
    third_moment = (
        variance.cast("double")
        * F.abs(price)
        * (F.pow(probability, 2) + F.pow(1 - probability, 2))
    )
    bucket_moments = open_deals.groupBy("contract_tier", "magnitude").agg(
        F.count("*").alias("open_deals"),
        F.sum(price * probability).alias("mean"),
        F.sum(variance).alias("variance"),
        F.sum(third_moment).alias("third_moment"),
    )

    scope_window = Window.partitionBy("contract_tier")
    cumulative_window = scope_window.orderBy("magnitude")
    max_third_moment = (
        MAX_NORMAL_APPROX_ERROR
        / _BERRY_ESSEEN_CONSTANT
        * F.pow(F.sum("variance").over(cumulative_window), 1.5)
    )
    is_normal = F.sum("third_moment").over(cumulative_window) <= max_third_moment
    with_cutoff = bucket_moments.withColumn(
        "candidate", F.when(is_normal, F.col("magnitude")).otherwise(_CERTAIN)
    )
    with_cutoff = with_cutoff.withColumn(
        "normal_up_to", F.max("candidate").over(scope_window)
    )

    is_approximated = F.col("magnitude") <= F.col("normal_up_to")
    moment_cols = ("open_deals", "mean", "variance")
    return with_cutoff.groupBy(_scope_join_key(), "normal_up_to").agg(
        *(F.sum(name).alias(name) for name in moment_cols),
        *(
            F.sum(F.when(is_approximated, F.col(name)).otherwise(0)).alias(
                f"normal_{name}"
            )
            for name in moment_cols
        ),
    )


def _normal_scenarios(moments: DataFrame, seed: int) -> DataFrame:
    """Sample each scenario's normal component with a Box-Muller transform of two hash-based uniform draws."""

    def sample_uniform(stream: int) -> Column:
        return (
            F.pmod(F.xxhash64("scenario", F.lit(stream), F.lit(seed)), F.lit(2**52))
            + 0.5
        ) / 2**52

    standard_normal = F.sqrt(-2 * F.log(sample_uniform(0))) * F.cos(
        2 * math.pi * sample_uniform(1)
    )
    arr_euros = F.col("normal_mean") + F.sqrt("normal_variance") * standard_normal
    scenarios = moments.withColumn(
        "scenario", F.explode(F.sequence(F.lit(0), F.lit(NUM_SCENARIOS - 1)))
    )
    return scenarios.select(
        "scope.contract_tier",
        "scenario",
        (arr_euros * 100).cast("decimal(28,0)").alias("cents"),
    )


def _sampled_scenarios(
    open_deals: DataFrame, moments: DataFrame, seed: int
) -> DataFrame:
    """Simulate won ARR per block and scenario for deals not covered by the normal approximation."""
    num_blocks = F.ceil(
        (F.col("open_deals") - F.col("normal_open_deals")) / _DEALS_PER_TASK
    )
    joined = skew_aware_join(
        open_deals,
        moments.select("scope", "normal_up_to", num_blocks.alias("blocks")),
        "scope",
        spread_by="deal_id",
    )
    large_deals = joined.where(F.col("magnitude") > F.col("normal_up_to")).select(
        "contract_tier",
        F.pmod(F.xxhash64("deal_id"), "blocks").alias("block"),
        "deal_id",
        "cents",
        "chance",
    )
    # Set the partition count explicitly so AQE doesn't coalesce these small but compute-heavy partitions.
    repartitioned = large_deals.repartition(
        shuffle_partitions(open_deals.sparkSession), "contract_tier", "block"
    )
    schema = "contract_tier string, scenario int, cents bigint"
    return repartitioned.groupBy("contract_tier", "block").applyInPandas(
        lambda block: _simulate_block(block, seed), schema
    )


def _simulate_block(block: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Simulate one block of deals, seeding an RNG per deal so results don't depend on how deals are grouped."""
    won_cents = np.zeros(NUM_SCENARIOS, dtype=np.int64)
    for deal_id, cents, probability in zip(
        block["deal_id"], block["cents"], block["chance"], strict=True
    ):
        draws = np.random.default_rng([seed, deal_id % 2**64]).random(
            NUM_SCENARIOS, dtype=np.float32
        )
        won_cents += (draws < float(probability)) * cents
    return pd.DataFrame(
        {
            "contract_tier": block["contract_tier"].iloc[0],
            "scenario": range(NUM_SCENARIOS),
            "cents": won_cents,
        }
    )


def query_forecast_arr_range(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast expected, P10, P50 and P90 ARR from open deals, per tier and overall."""
    return forecast_arr_range(read_table(spark, folder, "deals"))
