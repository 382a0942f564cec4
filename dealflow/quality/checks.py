"""Data quality checks on the exports. Each reports one type of violation to fix in the source spreadsheets."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.columns import evaluate_once
from dealflow.operators.joins import skew_aware_join
from dealflow.operators.star import key_by_account_id
from dealflow.quality.rules import (
    ACCOUNT_EXPORT,
    DEAL_EXPORT,
    ExportSpec,
    rule_violation_conditions,
    with_typed_values,
)
from dealflow.sources.tables import read_table, read_tables

_LOCATION_COLUMNS = ("table_name", "row_id", "column_name")


def check_not_null(account_export: DataFrame, deal_export: DataFrame) -> DataFrame:
    """Report nulls in required columns. Empty strings don't count as null."""
    return _check_both_exports(
        _make_rule_check("required"), account_export, deal_export
    ).select(*_LOCATION_COLUMNS, "source_id")


def check_types(account_export: DataFrame, deal_export: DataFrame) -> DataFrame:
    """Report values that exceed their column's maximum length or can't be cast to its type."""
    return _check_both_exports(
        _make_rule_check("type"), account_export, deal_export
    ).select(*_LOCATION_COLUMNS, "bad_value")


def check_ranges(account_export: DataFrame, deal_export: DataFrame) -> DataFrame:
    """Report numbers that cast successfully but are out of range after rounding to the column's scale."""
    return _check_both_exports(
        _make_rule_check("range"), account_export, deal_export
    ).select(*_LOCATION_COLUMNS, "bad_value")


def check_allowed_values(deal_export: DataFrame) -> DataFrame:
    """Report stages and tiers that don't exactly match an allowed value."""
    violations = _make_rule_check("allowed")(deal_export, DEAL_EXPORT)
    return violations.select(
        "row_id", "column_name", F.col("source_id").alias("deal_id"), "bad_value"
    )


def check_primary_key(account_export: DataFrame, deal_export: DataFrame) -> DataFrame:
    """Report duplicate ids, and whether their rows are ``identical`` or conflicting."""
    return _check_both_exports(_find_duplicate_ids, account_export, deal_export)


def check_foreign_key(account_export: DataFrame, deal_export: DataFrame) -> DataFrame:
    """Report deals that reference an account missing from the account export."""
    deals = deal_export.where(F.col("account_id").isNotNull())
    account_ids = key_by_account_id(account_export).distinct()
    orphans = skew_aware_join(
        deals, account_ids, "account_id", spread_by="row_id", how="left_anti"
    )
    return orphans.select("row_id", "deal_id", "account_id")


def _check_both_exports(
    check: Callable[[DataFrame, ExportSpec], DataFrame],
    account_export: DataFrame,
    deal_export: DataFrame,
) -> DataFrame:
    account_violations, deal_violations = (
        check(rows, export).select(F.lit(export.name).alias("table_name"), "*")
        for rows, export in (
            (account_export, ACCOUNT_EXPORT),
            (deal_export, DEAL_EXPORT),
        )
    )
    return account_violations.unionByName(deal_violations)


def _make_rule_check(rule: str) -> Callable[[DataFrame, ExportSpec], DataFrame]:
    """Build a check that reports violations of ``rule`` across all columns in one scan, without a shuffle."""

    def check(rows: DataFrame, export: ExportSpec) -> DataFrame:
        conditions_by_column = {
            field.name: rule_violation_conditions(field) for field in export.table
        }
        violations = [
            F.when(
                conditions[rule],
                F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string")),
            )
            for name, conditions in conditions_by_column.items()
            if rule in conditions
        ]
        exploded_violations = F.inline(F.array_compact(F.array(*violations))).alias(
            "column_name", "bad_value"
        )
        return with_typed_values(rows, export).select(
            "row_id", F.col(export.id_column).alias("source_id"), exploded_violations
        )

    return check


def _find_duplicate_ids(rows: DataFrame, export: ExportSpec) -> DataFrame:
    """Find duplicate ids, comparing rows by a 128-bit digest to keep shuffle size independent of row width."""
    digest = F.sha2(F.to_json(F.struct(*export.table.fieldNames())), 256)
    hashed_rows = rows.select(
        F.col(export.id_column).alias("source_id"),
        "row_id",
        evaluate_once(digest).alias("digest"),
    )
    digest_halves = [
        F.conv(F.substring("digest", start, 16), 16, -10).cast("bigint")
        for start in (1, 17)
    ]
    high_bits_match, low_bits_match = (
        F.min(half) == F.max(half) for half in digest_halves
    )
    grouped = hashed_rows.where(F.col("source_id").isNotNull()).groupBy("source_id")
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        (high_bits_match & low_bits_match).alias("identical"),
    ).where(F.col("row_count") > 1)


def read_exports(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the account export and the deal export from ``folder``."""
    return read_tables(spark, folder, ACCOUNT_EXPORT.name, DEAL_EXPORT.name)


def query_check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Report nulls in required columns of the account and deal exports."""
    return check_not_null(*read_exports(spark, folder))


def query_check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Report exported values that exceed their column's maximum length or can't be cast to its type."""
    return check_types(*read_exports(spark, folder))


def query_check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Report exported headcounts, scores, prices and probabilities that are out of range."""
    return check_ranges(*read_exports(spark, folder))


def query_check_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report exported deals whose stage or tier isn't an allowed value."""
    return check_allowed_values(read_table(spark, folder, DEAL_EXPORT.name))


def query_check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate ids in the exports, distinguishing exact duplicates from conflicting rows."""
    return check_primary_key(*read_exports(spark, folder))


def query_check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Report exported deals that reference an account missing from the account export."""
    return check_foreign_key(*read_exports(spark, folder))
