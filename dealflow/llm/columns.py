"""Column expressions and DataFrame helpers shared by the corpus operators."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.columns import ColumnOrName

# Composite document key. Ids may be null or duplicated, so rows are the same document only if id and text match.
DOCUMENT_KEY = ("doc_id", "row_hash")


def coalesce_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: ColumnOrName = "text") -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    # Splitting on a single literal character is several times faster than matching a regex.
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        "\t\n\v\f\r",
        coalesce_empty(text),
    )
    return F.array_remove(F.split(normalized, " "), "")


def with_row_hash(docs: DataFrame) -> DataFrame:
    """Add ``row_hash``, a hash of ``doc_id`` and ``text``, to complete the :data:`DOCUMENT_KEY`."""
    return docs.withColumn(
        "row_hash", F.xxhash64(F.col("doc_id").cast("bigint"), "text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the :data:`DOCUMENT_KEY` columns and ``text``, replacing null text with an empty string."""
    return with_row_hash(docs).select(
        F.col("doc_id").cast("bigint"), "row_hash", coalesce_empty().alias("text")
    )


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: tuple[str, ...],
    how: str = "inner",
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping the key columns of ``left_df``."""
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def alias_passthrough_columns(df: DataFrame, *required_cols: str) -> DataFrame:
    """Give all columns except ``required_cols`` temporary aliases to avoid collisions with intermediate columns."""
    return df.toDF(
        *(
            name if name in required_cols else _passthrough_alias(index)
            for index, name in enumerate(df.columns)
        )
    )


def restore_passthrough_columns(
    result_df: DataFrame, original_df: DataFrame, *added_cols: str
) -> DataFrame:
    """Reverse :func:`alias_passthrough_columns` and append ``added_cols``, which replace columns of the same name."""
    result_cols = set(result_df.columns)
    restored_cols = [
        F.col(
            _passthrough_alias(index)
            if _passthrough_alias(index) in result_cols
            else name
        ).alias(name)
        for index, name in enumerate(original_df.columns)
        if name.lower() not in added_cols
    ]
    return result_df.select(*restored_cols, *added_cols)


def _passthrough_alias(index: int) -> str:
    return f"_aside_{index}"
