"""Predicates and duration expressions for the deals table.

A deal can be closed by stage or by having a close date, and the two are not guaranteed to be
consistent. Win rates and ARR use the stage; sales cycles and ages use the close date.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.domain import HIGH_SIGNAL_THRESHOLD, LOST, STAGES, TIERS, TOP_TIER, WON
from dealflow.functions.columns import ColumnOrName, translate
from dealflow.functions.dates import (
    DateOrDatetime,
    date_literal,
    timestamp_literal,
    micros_between,
    utc_date,
)


def is_won() -> Column:
    """Return whether the deal is in the won stage."""
    return F.col("deal_stage") == WON


def is_lost() -> Column:
    """Return whether the deal is in the lost stage."""
    return F.col("deal_stage") == LOST


def is_decided(stage_col: str = "deal_stage") -> Column:
    """Return whether the deal is in a closed stage (won or lost)."""
    return F.col(stage_col).isin(WON, LOST)


def has_close_date() -> Column:
    """Return whether the deal has a close date, regardless of its stage."""
    return F.col("close_date").isNotNull()


def is_upgradeable() -> Column:
    """Return whether the deal is won and not already on the top tier."""
    return is_won() & (F.col("contract_tier") != TOP_TIER)


def has_high_signal(threshold: float = HIGH_SIGNAL_THRESHOLD) -> Column:
    """Return whether the health signal is strictly above ``threshold``."""
    return F.col("expansion_signal_score") > threshold


def won_arr() -> Column:
    """Return the deal's ARR if it is won, otherwise null."""
    return F.when(is_won(), F.col("arr_value"))


def weighted_arr() -> Column:
    """Return the deal's expected value: ARR weighted by the sales rep's win probability."""
    return F.col("arr_value") * F.col("win_probability")


def cycle_days() -> Column:
    """Return calendar days from creation to close, or null if the deal has no close date."""
    return F.datediff("close_date", utc_date("created_at"))


def age_days(as_of: DateOrDatetime) -> Column:
    """Return calendar days from creation to ``as_of``, or null if the deal has a close date."""
    return F.when(
        ~has_close_date(), F.datediff(date_literal(as_of), utc_date("created_at"))
    )


def age_micros(as_of: DateOrDatetime) -> Column:
    """Return microseconds from creation to ``as_of``, or null if the deal has a close date."""
    return F.when(
        ~has_close_date(), micros_between("created_at", timestamp_literal(as_of))
    )


def stage_order(
    stage: ColumnOrName = "deal_stage", stages: Sequence[str] = STAGES
) -> Column:
    """Return the 1-based position of a stage in ``stages``. Unknown and null stages sort last."""
    return translate(
        stage,
        {name: position for position, name in enumerate(stages, 1)},
        len(stages) + 1,
    )


def tier_rank(tier: ColumnOrName = "contract_tier") -> Column:
    """Return the 1-based rank of a tier by ascending price, or null for an unknown tier."""
    return translate(tier, {name: rank for rank, name in enumerate(TIERS, 1)})
