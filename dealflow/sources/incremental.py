"""Incremental Parquet tables. Writing a batch never rewrites earlier batches."""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dealflow.operators.joins import prefilter_by_keys
from dealflow.operators.latest import latest_per_key
from dealflow.sources import files

BATCH = "batch"
# The batch id of a table's initial load. Later batches are numbered from 1.
SEED_BATCH = 0

# Keep Parquet pages small, since a point lookup reads one page per column.
_ROWS_PER_PAGE = 200


class BatchTable:
    """An append-only table with one partition per batch, each written exactly once.

    If ``sorted_by`` is set, files are sorted by those columns and use small pages for efficient point lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.sorted_by = sorted_by

    def batches(self) -> list[int]:
        """Return the stored batch ids in ascending order."""
        return files.list_partition_numbers(self.spark, self.path, BATCH)

    def last_batch(self) -> int:
        """Return the last consecutive batch id from 1, or ``SEED_BATCH``. Binary search avoids listing partitions."""

        def is_missing(batch_id: int) -> bool:
            return not files.exists(self.spark, self._folder(batch_id))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def append(self, df: DataFrame) -> int:
        """Write ``df`` as the next batch and return its batch id."""
        batch_id = self.last_batch() + 1
        self._write(df, batch_id)
        return batch_id

    def write_once(self, batch_id: int, build_df: Callable[[], DataFrame]) -> None:
        """Compute and write a batch, unless an earlier attempt has already written it."""
        if not files.exists(self.spark, self._folder(batch_id)):
            self._write(build_df(), batch_id)

    def read(self) -> DataFrame:
        """Read all batches, returning an empty DataFrame if there are none."""
        return self.read_numbered(self.batches()).drop(BATCH)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id))

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType([*self.schema, StructField(BATCH, LongType())])
        if not batch_ids:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))

    def _write(self, df: DataFrame, batch_id: int) -> None:
        df = df.select(*self.schema.names).to(self.schema)
        options = {}
        if self.sorted_by:
            df = df.sortWithinPartitions(*self.sorted_by)
            options = {"parquet.page.row.count.limit": _ROWS_PER_PAGE}
        with files.staged(self.spark, self._folder(batch_id)) as staging_path:
            df.write.options(**options).parquet(staging_path)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"


class UpsertTable:
    """A merge-on-read table stored as a snapshot plus subsequent changes, both sorted by key.

    The current row for a key is the one with the highest ``newest_by``, which defaults to the batch id. Every
    ``compact_every`` batches, the changes are compacted into a new snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        compact_every: int = 100,
        newest_by: str = BATCH,
    ) -> None:
        self.snapshots = BatchTable(spark, f"{path}/snapshots", schema, sorted_by=key)
        self.changes = BatchTable(
            spark, f"{path}/changes", self.snapshots.schema, sorted_by=key
        )
        self.key = key
        self.compact_every = compact_every
        self.newest_by = newest_by

    def seed(self, build_df: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot if it doesn't already exist."""
        self._write_snapshot(SEED_BATCH, build_df)

    def upsert(self, df: DataFrame) -> int:
        """Upsert ``df``, which must have at most one row per key, and return the batch id."""
        batch_id = self.changes.append(df)
        if batch_id % self.compact_every == 0:
            self._write_snapshot(batch_id, self.read)
        return batch_id

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot, changes = self._parts()
        if self.newest_by != BATCH:
            return self._newest(snapshot.unionByName(changes))
        changed_keys = changes.select(*self.key)
        join_condition = reduce(
            and_, (snapshot[name].eqNullSafe(changed_keys[name]) for name in self.key)
        )
        return (
            snapshot.join(changed_keys, join_condition, "left_anti")
            .drop(BATCH)
            .unionByName(self._newest(changes))
        )

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the non-null keys in ``keys_df``. Small lookups skip most other rows."""
        snapshot, changes = self._parts()
        prefiltered = prefilter_by_keys(
            snapshot.unionByName(changes), keys_df, self.key[0]
        )
        return self._newest(
            prefiltered.join(
                keys_df.select(*self.key).distinct(), list(self.key), "left_semi"
            )
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self.key, [self.newest_by]).drop(BATCH)

    def _write_snapshot(self, batch_id: int, build_df: Callable[[], DataFrame]) -> None:
        self.snapshots.write_once(
            batch_id, lambda: build_df().repartitionByRange(*self.key)
        )

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        snapshot_ids = self.snapshots.batches()[-1:]
        change_batch_ids = range(
            max(snapshot_ids, default=SEED_BATCH) + 1, self.changes.last_batch() + 1
        )
        return self.snapshots.read_numbered(snapshot_ids), self.changes.read_numbered(
            change_batch_ids
        )
