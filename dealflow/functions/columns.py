"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def clamp(value: ColumnOrName, min_value: float, max_value: float) -> Column:
    """Clamp a non-null value to the range ``[min_value, max_value]``."""
    return F.least(F.greatest(value, F.lit(min_value)), F.lit(max_value))


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, preventing Spark from inlining it into downstream filters.

    The result is a single-row generator, so it must be a top-level expression in ``select`` or ``withColumn``.
    """
    return F.explode(F.array(expr))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition, or ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def translate(
    key: ColumnOrName, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up ``key`` in a small constant mapping without a join."""
    key = as_column(key)
    return first_match(
        ((key == map_key, value) for map_key, value in mapping.items()), default
    )
