"""Deal stage transitions derived from the change feed."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.domain import WON
from dealflow.functions.dates import MICROS_PER_DAY, micros_between
from dealflow.functions.deals import is_decided
from dealflow.functions.exact import safe_divide, widen_integer
from dealflow.operators.histories import SlicedHistories
from dealflow.sources.change_feed import VERSION_ORDER
from dealflow.sources.tables import read_table


def build_stage_intervals(updates: DataFrame) -> DataFrame:
    """Return one row per completed stage interval of a deal, with its entry time, exit time and next stage."""
    stage = F.col("deal_stage")
    versions = _build_version_histories(updates).with_previous(
        "deal_stage", "from_stage"
    )
    stage_changes = versions.where(~stage.eqNullSafe(F.col("from_stage")))
    intervals = stage_changes.with_previous("updated_at", "entered_at").rows.where(
        F.col("from_stage").isNotNull()
    )
    left_at = F.col("updated_at").alias("left_at")
    return intervals.select(
        "deal_id",
        "update_id",
        "from_stage",
        stage.alias("to_stage"),
        "entered_at",
        left_at,
    )


def compute_stage_dwell_times(updates: DataFrame) -> DataFrame:
    """Compute the frequency of each stage transition and the average dwell time before it."""
    transition_count = F.count("*")
    total_dwell_micros = F.sum(widen_integer(micros_between("entered_at", "left_at")))
    total_exits = F.sum(transition_count).over(Window.partitionBy("from_stage"))
    return (
        build_stage_intervals(updates)
        .groupBy("from_stage", "to_stage")
        .agg(
            transition_count.alias("moves"),
            (safe_divide(total_dwell_micros, transition_count) / MICROS_PER_DAY).alias(
                "avg_days"
            ),
            (transition_count / total_exits).alias("share_of_exits"),
        )
    )


def compute_stage_win_probabilities(updates: DataFrame) -> DataFrame:
    """Compute the eventual win probability from each open stage, using each tier's historical transition rates."""
    histories = _build_version_histories(
        updates.withColumn("state", F.struct("contract_tier", "deal_stage")), "state"
    )
    stage_pairs = histories.with_previous("state", "before").rows.select(
        "before.*", F.col("deal_stage").alias("to_stage")
    )
    transitions = stage_pairs.where(
        ~is_decided() & (F.col("deal_stage") != F.col("to_stage"))
    )
    # Aggregate to one row per stage pair, so each tier's pandas group stays small regardless of feed size.
    counts = transitions.groupBy("contract_tier", "deal_stage", "to_stage").agg(
        F.count("*").alias("moves")
    )
    schema = "contract_tier string, deal_stage string, moves bigint, win_chance double"
    return counts.groupBy("contract_tier").applyInPandas(
        _solve_absorption_probabilities, schema
    )


def _build_version_histories(updates: DataFrame, *extra_cols: str) -> SlicedHistories:
    distinct_versions = updates.select(
        "deal_id", *VERSION_ORDER, "deal_stage", *extra_cols
    ).distinct()
    return SlicedHistories.of(distinct_versions, "deal_id", VERSION_ORDER)


def _solve_absorption_probabilities(counts: pd.DataFrame) -> pd.DataFrame:
    """Solve one tier's Markov chain for the probability of absorption in the won stage."""
    count_matrix = counts.pivot_table(
        index="deal_stage",
        columns="to_stage",
        values="moves",
        aggfunc="sum",
        fill_value=0,
    )
    total_exits = count_matrix.sum(axis=1)
    transition_probs = (
        count_matrix.div(total_exits, axis=0)
        .reindex(columns=[*count_matrix.index, WON], fill_value=0)
        .to_numpy()
    )
    open_stage_probs = transition_probs[:, :-1]
    direct_win_probs = transition_probs[:, -1]

    # Exclude stages with no path to a win, since a closed loop among them would make the system singular.
    can_reach_win = direct_win_probs > 0
    for _ in count_matrix.index:
        can_reach_win = can_reach_win | (open_stage_probs @ can_reach_win > 0)
    win_probs = np.zeros(len(count_matrix))
    win_probs[can_reach_win] = np.linalg.solve(
        np.eye(can_reach_win.sum())
        - open_stage_probs[np.ix_(can_reach_win, can_reach_win)],
        direct_win_probs[can_reach_win],
    )

    result = pd.DataFrame(
        {"moves": total_exits, "win_chance": win_probs.clip(0, 1)}
    ).reset_index()
    return result.assign(contract_tier=counts["contract_tier"].iloc[0])


def query_stage_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each deal's completed stage intervals, which the deals table does not record."""
    return build_stage_intervals(read_table(spark, folder, "deal_updates"))


def query_stage_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observed dwell time in each stage and the distribution of next stages."""
    return compute_stage_dwell_times(read_table(spark, folder, "deal_updates"))


def query_stage_win_chances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eventual win probability from each open stage, as a check on the reps' own estimates."""
    return compute_stage_win_probabilities(read_table(spark, folder, "deal_updates"))
