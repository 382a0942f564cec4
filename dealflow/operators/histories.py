"""Skew-resistant lag and forward fill over per-key histories of any length."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dealflow.session import shuffle_partitions
from dealflow.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"


@dataclass(frozen=True)
class SlicedHistories:
    """Ordered per-key histories, range-partitioned into slices of roughly equal size.

    A window partitioned by key alone would put the longest history into one task. Here a long history
    spans several slices, and only the last row of each slice is carried over to the next.
    """

    sliced: DataFrame
    key: str
    order_by: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> Self:
        """Range-partition ``df`` by ``key`` and ``order_by``, which together must be unique.

        The slices are materialized because Spark would sample different range boundaries on each recomputation.
        """
        sliced = df.repartitionByRange(key, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
        return cls(materialize(sliced), key, order_by)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, without the internal slice id."""
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> Self:
        """Filter the rows. Subsequent operations treat the remaining rows as consecutive."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_previous(self, column: str, output_col: str) -> Self:
        """Add the value of ``column`` from the key's previous row, or null for its first row."""
        window = self._in_slice()
        previous = F.when(
            F.row_number().over(window) > 1, F.lag(column).over(window)
        ).otherwise(self._carried())
        return self._with_column(output_col, previous, column, handed_on_if=F.lit(True))

    def filled_forward(self, column: str) -> Self:
        """Forward-fill nulls in ``column`` with the key's last preceding non-null value, if any."""
        running_window = self._in_slice().rowsBetween(Window.unboundedPreceding, 0)
        filled = F.coalesce(
            F.last(column, ignorenulls=True).over(running_window), self._carried()
        )
        return self._with_column(
            column, filled, column, handed_on_if=F.col(column).isNotNull()
        )

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COLUMN, self.key).orderBy(*self.order_by)

    def _carried(self) -> Column:
        """Return the value carried over from earlier slices if its key matches this row's key."""
        return F.when(
            F.col(_CARRY_COLUMN)["key"].eqNullSafe(F.col(self.key)),
            F.col(_CARRY_COLUMN)["value"],
        )

    def _with_column(
        self, output_col: str, value: Column, source_col: str, handed_on_if: Column
    ) -> Self:
        """Add ``value`` as ``output_col``, making each slice's carry-over available to the expression.

        The carry-over is ``source_col`` from the last row before the slice that satisfies ``handed_on_if``.
        """
        last_row = F.max_by(
            F.struct(F.col(self.key).alias("key"), F.col(source_col).alias("value")),
            F.when(handed_on_if, F.struct(self.key, *self.order_by)),
        )
        preceding_slices = Window.orderBy(_SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        # One row per slice, so the row count is bounded by the number of shuffle partitions.
        carry_over = (
            self.sliced.groupBy(_SLICE_COLUMN)
            .agg(last_row.alias("last"))
            .select(
                _SLICE_COLUMN,
                F.last("last", ignorenulls=True)
                .over(preceding_slices)
                .alias(_CARRY_COLUMN),
            )
        )

        # Partition directly by slice id, since hashing could put slices of one long history in the same task.
        repartitioned = self.sliced.repartitionById(
            shuffle_partitions(self.sliced.sparkSession), F.col(_SLICE_COLUMN)
        )
        joined = repartitioned.join(F.broadcast(carry_over), _SLICE_COLUMN)
        return replace(
            self, sliced=joined.withColumn(output_col, value).drop(_CARRY_COLUMN)
        )
