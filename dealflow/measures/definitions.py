"""Definitions of the deal-level measures.

Each measure is a sum over deals or a ratio of two sums. Sums can be pre-aggregated per account before the
join and rolled up per slice after it, which keeps every slice cheap to compute.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.dates import DateOrDatetime
from dealflow.functions.deals import (
    age_days,
    cycle_days,
    has_close_date,
    is_decided,
    is_upgradeable,
    is_won,
    weighted_arr,
)
from dealflow.functions.exact import MONEY_TYPE, WEIGHTED_MONEY_TYPE, safe_divide


@dataclass(frozen=True)
class Measure:
    """A measure defined as the sum of ``amount``, optionally divided by the sum of ``per``."""

    amount: Column
    per: Column | None = None
    data_type: str = "double"
    if_empty: int | None = None
    # If set, the measure applies its own stage filter and ignores any grouping or filtering by stage.
    overrides_stage: bool = False

    def parts(self, name: str) -> dict[str, Column]:
        """Return the per-deal component expressions to sum, keyed by column name."""
        return (
            {name: self.amount}
            if self.per is None
            else {name: self.amount, f"{name}_per": self.per}
        )

    def from_sums(self, name: str) -> Column:
        """Compute the measure from its summed components."""
        value = F.col(name) if self.per is None else safe_divide(name, f"{name}_per")
        return F.coalesce(value, F.lit(self.if_empty)).cast(self.data_type).alias(name)


def _count_measure(condition: Column) -> Measure:
    return Measure(condition.cast("int"), data_type="bigint", if_empty=0)


def _mean_measure(value: Column) -> Measure:
    return Measure(value, per=value.isNotNull().cast("int"))


def _arr_measure(stage_filter: Column) -> Measure:
    return Measure(
        F.when(stage_filter, F.col("arr_value")),
        data_type=MONEY_TYPE,
        overrides_stage=True,
    )


def deal_measure(name: str, as_of: DateOrDatetime) -> Measure:
    """Look up a measure by ``name``, using ``as_of`` as the reference time for deal ages."""
    factories: dict[str, Callable[[], Measure]] = {
        "total_arr": lambda: Measure(F.col("arr_value"), data_type=MONEY_TYPE),
        "weighted_arr": lambda: Measure(weighted_arr(), data_type=WEIGHTED_MONEY_TYPE),
        "won_arr": lambda: _arr_measure(is_won()),
        "open_arr": lambda: _arr_measure(~is_decided()),
        "avg_days_to_close": lambda: _mean_measure(cycle_days()),
        "avg_days_open": lambda: _mean_measure(age_days(as_of)),
        "readiness_index": lambda: _mean_measure(
            F.when(is_upgradeable(), F.col("expansion_signal_score"))
        ),
        "win_rate": lambda: Measure(
            is_won().cast("int"), per=is_decided().cast("int"), if_empty=0
        ),
        "deal_count": lambda: _count_measure(F.lit(True)),
        "won_deals": lambda: _count_measure(is_won()),
        "decided_deals": lambda: _count_measure(is_decided()),
        "undecided_deals": lambda: _count_measure(~is_decided()),
        "dated_deals": lambda: _count_measure(has_close_date()),
        "undated_deals": lambda: _count_measure(~has_close_date()),
        "upgradeable_deals": lambda: _count_measure(is_upgradeable()),
    }
    if name not in factories:
        raise ValueError(
            f"unknown measure {name!r}; the deal measures are {', '.join(factories)}"
        )
    return factories[name]()


def get_measure_components(measures: dict[str, Measure]) -> dict[str, Column]:
    """Return the per-deal component expressions of all ``measures``, keyed by column name."""
    return {
        component: expr
        for name, measure in measures.items()
        for component, expr in measure.parts(name).items()
    }
