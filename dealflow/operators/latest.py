"""Record deduplication by key."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_by``.

    Partial aggregation lets every task reduce a key to one row before the shuffle.
    """
    non_key_values = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(non_key_values, F.struct(*order_by)).alias("latest")
    )
    return latest.select(
        *(name if name in keys else f"latest.{name}" for name in df.columns)
    )


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null integer ``key`` in each Arrow batch, without a shuffle.

    On a stream, ``dropDuplicates`` does no map-side deduplication and would send every copy of a heavily
    duplicated row to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema)
