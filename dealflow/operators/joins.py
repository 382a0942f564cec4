"""Joins for skewed keys, and for small batches against large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.session import fits_broadcast, num_work_units

SAMPLE_FRACTION = 0.01
# A key with fewer rows than this is never worth salting.
HOT_KEY_ROWS = 10_000
# Any key outside the top 1,000 accounts for less than 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1_000
# Up to this many batch keys are pushed down as equality predicates; larger batches use a min/max range.
MAX_PUSHED_KEYS = 256

_SALT_COLUMN = "_salt"


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key, salting hot keys to avoid skew.

    If the lookup is too large to broadcast, a quick job samples the join keys. Rows with hot keys are then
    salted by ``spread_by``, a column that varies within a key, and only those keys' lookup rows are
    replicated for each salt. Sampling affects only the partitioning, never the result.

    The join keys must have the same names and types on both sides. Pass ``keys_like`` to sample it
    instead of ``rows`` when it has a similar key distribution and is cheaper to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup returns each of its rows at most once, which a {how} join doesn't"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if any(rows.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(
            f"the key columns {keys} must have the same types on both sides"
        )

    key_hash = F.xxhash64(*keys)
    num_salts = num_work_units(rows.sparkSession)
    hot_hashes = (
        []
        if fits_broadcast(lookup)
        else _sample_frequent_values(
            rows if keys_like is None else keys_like, key_hash, 1 / num_salts
        )
    )
    if not hot_hashes:
        return rows.join(lookup, keys, how)

    salts_per_key = (
        F.when(key_hash.isin(hot_hashes), num_salts).otherwise(1).cast("bigint")
    )
    salted = rows.withColumn(_SALT_COLUMN, F.pmod(F.xxhash64(spread_by), salts_per_key))
    replicated = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def _sample_frequent_values(
    rows: DataFrame, column: Column, min_fraction: float
) -> list[int]:
    """Return non-null values with at least ``min_fraction`` of a sample and an estimated ``HOT_KEY_ROWS`` rows."""
    sample = rows.select(column.alias("value")).sample(SAMPLE_FRACTION, seed=0)
    counts = dict(
        sample.rollup("value").count().orderBy(F.desc("count")).take(1 + MAX_HOT_KEYS)
    )
    sample_size = counts.pop(None, 0)
    min_count = max(min_fraction * sample_size, HOT_KEY_ROWS * SAMPLE_FRACTION)
    return [value for value, count in counts.items() if count >= min_count]


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to a superset of the rows matching the keys in ``batch``, using predicate pushdown.

    If the table is stored sorted by that key, Parquet statistics let the scan skip all irrelevant pages.
    """
    keys = batch.select(key).dropna().distinct().take(MAX_PUSHED_KEYS + 1)
    if len(keys) <= MAX_PUSHED_KEYS:
        # Use equality predicates, since Parquet pushdown would reduce an IN list to its min/max range.
        return table.where(_any_of([F.col(key) == value for (value,) in keys]))
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    return table.where(F.col(key).between(F.lit(min_key), F.lit(max_key)))


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with OR in a balanced tree, since Spark traverses expressions recursively."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def prune_for_join(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Drop rows of ``table`` that can't match ``batch``, where this is possible without a shuffle.

    An outer join from a small batch would otherwise shuffle the whole table.
    """
    candidates = prefilter_by_keys(table, batch, key)
    keys = batch.select(key)
    return (
        candidates.join(keys, key, "left_semi") if fits_broadcast(keys) else candidates
    )
