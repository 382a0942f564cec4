"""Bracket expressions for grouping in reports. Null input returns null rather than the top bracket."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column

from dealflow.domain import NURTURE_SCORE, PRIORITY_SCORE
from dealflow.functions.columns import ColumnOrName, as_column, first_match

# Bracket labels and boundaries in ascending order. The numeric prefixes make the labels sortable.
COMPANY_SIZES = (
    "1. SMB (≤50)",
    "2. Mid-Market (51-200)",
    "3. Growth (201-1000)",
    "4. Enterprise (1000+)",
)
COMPANY_SIZE_BOUNDS = (50, 200, 1_000)
DEAL_SIZES = ("1. <€25K", "2. €25K-€75K", "3. €75K-€150K", "4. €150K+")
DEAL_SIZE_BOUNDS = (25_000, 75_000, 150_000)
ICP_BANDS = ("1. <50 (disqualify)", "2. 50-74 (nurture)", "3. 75+ (BDR priority)")
ROUTES = ("DISQUALIFY", "NURTURE", "BDR_PRIORITY")
SCORE_BOUNDS = (NURTURE_SCORE, PRIORITY_SCORE)


def company_size_bracket(employees: ColumnOrName = "employee_count") -> Column:
    """Return the company size bracket for a headcount. Upper bounds are inclusive."""
    return _assign_bracket(employees, operator.le, COMPANY_SIZE_BOUNDS, COMPANY_SIZES)


def deal_size_bracket(arr: ColumnOrName = "arr_value") -> Column:
    """Return the deal size bracket for an ARR value. Upper bounds are exclusive."""
    return _assign_bracket(arr, operator.lt, DEAL_SIZE_BOUNDS, DEAL_SIZES)


def icp_band(score: ColumnOrName = "icp_score") -> Column:
    """Return the reporting band for a lead score, using the same thresholds as :func:`lead_route`."""
    return _assign_bracket(score, operator.lt, SCORE_BOUNDS, ICP_BANDS)


def lead_route(score: ColumnOrName = "icp_score") -> Column:
    """Return the routing decision for a lead score."""
    return _assign_bracket(score, operator.lt, SCORE_BOUNDS, ROUTES)


def _assign_bracket(
    value: ColumnOrName, compare: Callable, bounds: Sequence[int], labels: Sequence[str]
) -> Column:
    value = as_column(value)
    conditions = [*(compare(value, bound) for bound in bounds), value.isNotNull()]
    return first_match(zip(conditions, labels, strict=True))
