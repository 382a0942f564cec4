"""Row numbers and running totals over a whole table, without a single-partition window over its rows.

The ordering column is bucketed into ranges of roughly equal size. Each range is summed in its own task and
then offset by the total of all preceding ranges. The input is scanned three times, twice for its keys only,
so it should be a materialized table rather than the result of an expensive computation.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.session import num_work_units

_RANGE_COLUMN = "_range"
_CARRY_COLUMN = "_carried"


def number_rows(
    df: DataFrame, order_by: str, output_col: str, start: int = 1
) -> DataFrame:
    """Number the rows consecutively from ``start``, ordered by a unique, non-null numeric column."""
    numbered = running_total(df, F.lit(1), order_by, output_col)
    return numbered.withColumn(output_col, F.col(output_col) + (start - 1))


def running_total(
    df: DataFrame,
    amount: Column,
    order_by: str,
    output_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each partition, including the current row.

    ``order_by`` must be numeric and unique within a partition. None of the columns involved may be null.
    """
    bucketed = _with_range_ids(df, order_by)
    range_keys = [*partition_by, _RANGE_COLUMN]

    cumulative_total = F.sum("total").over(
        Window.partitionBy(*partition_by).orderBy(_RANGE_COLUMN)
    )
    totals = bucketed.groupBy(*range_keys).agg(F.sum(amount).alias("total"))
    offsets = totals.select(
        *range_keys, (cumulative_total - F.col("total")).alias(_CARRY_COLUMN)
    )
    if not partition_by:
        # One row per range: the broadcast size depends on the number of shuffle partitions, not on the data.
        offsets = F.broadcast(offsets)

    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = bucketed.withColumn(output_col, F.sum(amount).over(running_window)).join(
        offsets, range_keys
    )
    return summed.withColumn(output_col, F.col(output_col) + F.col(_CARRY_COLUMN)).drop(
        _RANGE_COLUMN, _CARRY_COLUMN
    )


def _with_range_ids(df: DataFrame, column: str) -> DataFrame:
    """Add a quantile range id to each row. The boundaries are constants, so task retries assign the same ids."""
    num_ranges = num_work_units(df.sparkSession)
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = sorted(
        set(df.approxQuantile(column, probabilities, 0.5 / num_ranges))
    ) or [0.0]
    return Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=column,
        outputCol=_RANGE_COLUMN,
    ).transform(df)
