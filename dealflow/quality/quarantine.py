"""Split exports into valid and rejected rows, recording all rejection reasons."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.columns import first_match
from dealflow.operators.joins import skew_aware_join
from dealflow.operators.star import key_by_account_id
from dealflow.quality.checks import read_exports
from dealflow.quality.rules import (
    ACCOUNT_EXPORT,
    DEAL_EXPORT,
    ExportSpec,
    rule_violation_conditions,
    with_typed_values,
)
from dealflow.sources.exports import CORRUPT_RECORD_COLUMN
from dealflow.sources.scratch import Workspace, create_temp_folder
from dealflow.sources.tables import publish_tables


@dataclass(frozen=True)
class ValidationResult:
    """The valid and rejected rows of an export. Each input row appears exactly once across the two DataFrames.

    Both are readable only for the lifetime of the workspace they were created in.
    """

    # ``row_id`` and the typed warehouse columns.
    valid: DataFrame
    # ``row_id``, the raw columns and ``reasons``, such as "account_id:orphan,arr_value:range".
    rejected: DataFrame


def validate_accounts(
    account_export: DataFrame, workspace: Workspace
) -> ValidationResult:
    """Apply the import rules to accounts. If rows share an id, all but the first are rejected as duplicates."""
    return _validate_export(
        _with_first_row_id(account_export, ACCOUNT_EXPORT), ACCOUNT_EXPORT, workspace
    )


def validate_deals(
    deal_export: DataFrame, account_keys: DataFrame, workspace: Workspace
) -> ValidationResult:
    """Apply the import rules to deals and check that each references a valid account.

    ``account_keys`` has one row per valid account, mapping its source ``account_id`` to its warehouse
    ``lead_id``. Valid deals have their ``account_id`` remapped to that ``lead_id``.
    """
    df = _with_first_row_id(deal_export, DEAL_EXPORT)
    df = skew_aware_join(
        df,
        account_keys,
        "account_id",
        spread_by="row_id",
        how="left",
        keys_like=deal_export,
    )
    orphan_reason = F.when(
        F.col("account_id").isNotNull() & F.col("lead_id").isNull(), "account_id:orphan"
    )
    return _validate_export(
        df, DEAL_EXPORT, workspace, orphan_reason, account_id=F.col("lead_id")
    )


def quarantine_rows(
    account_export: DataFrame, deal_export: DataFrame, target: str
) -> DataFrame:
    """Publish the valid and rejected rows of both exports to ``target`` and return each row's validation status.

    Source ids are preserved. Deals of rejected accounts are rejected as orphans.
    """
    with Workspace() as workspace:
        accounts = validate_accounts(account_export, workspace)
        deals = validate_deals(
            deal_export, key_by_account_id(accounts.valid, "lead_id"), workspace
        )
        tables = {
            "valid_accounts": accounts.valid,
            "rejected_accounts": accounts.rejected,
            "valid_deals": deals.valid,
            "rejected_deals": deals.rejected,
        }
        published = publish_tables(account_export.sparkSession, target, tables)
    return _list_row_statuses(ACCOUNT_EXPORT, *published[:2]).unionByName(
        _list_row_statuses(DEAL_EXPORT, *published[2:])
    )


def _with_first_row_id(df: DataFrame, export: ExportSpec) -> DataFrame:
    """Add ``first_row_id``: the lowest ``row_id`` for a duplicate id, or null for a unique one."""
    id_counts = df.groupBy(export.id_column).agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("uses")
    )
    duplicate_ids = id_counts.where(F.col("uses") > 1).drop("uses")
    return skew_aware_join(
        df, duplicate_ids, export.id_column, spread_by="row_id", how="left"
    )


def _validate_export(
    df: DataFrame,
    export: ExportSpec,
    workspace: Workspace,
    *extra_reasons: Column,
    **overrides: Column,
) -> ValidationResult:
    row_id = F.col("row_id")
    reasons = [
        F.when(row_id.isNull(), "row_id:required").when(
            row_id > F.col("first_row_id"), f"{export.id_column}:duplicate"
        ),
        *extra_reasons,
    ]
    for field in export.table:
        rules = rule_violation_conditions(field).items()
        reasons.append(
            first_match(
                (is_violated, f"{field.name}:{rule}") for rule, is_violated in rules
            )
        )
    typed = F.col("typed")
    for name, value in overrides.items():
        typed = typed.withField(name, value)

    reasons_text = F.concat_ws(",", F.sort_array(F.array(*reasons)))
    raw_columns = export.table.fieldNames()
    if CORRUPT_RECORD_COLUMN in df.columns:
        reasons_text = F.when(
            F.col(CORRUPT_RECORD_COLUMN).isNull(), reasons_text
        ).otherwise("line:malformed")
        raw_columns = [*raw_columns, CORRUPT_RECORD_COLUMN]
    with_reasons = with_typed_values(df, export).withColumn("reasons", reasons_text)
    is_valid = F.col("reasons") == ""
    # Materialize once (typed values if valid, raw values if rejected) to avoid recomputing the rules and joins.
    validated = workspace.store(
        with_reasons.select(
            "row_id",
            "reasons",
            F.when(is_valid, typed).alias("typed"),
            F.when(~is_valid, F.struct(*raw_columns)).alias("raw"),
        )
    )
    return ValidationResult(
        valid=validated.where(is_valid).select("row_id", "typed.*"),
        rejected=validated.where(~is_valid).select("row_id", "raw.*", "reasons"),
    )


def _list_row_statuses(
    export: ExportSpec, valid: DataFrame, rejected: DataFrame
) -> DataFrame:
    all_rows = rejected.select("row_id", "reasons").union(
        valid.select("row_id", F.lit(""))
    )
    is_valid = (F.col("reasons") == "").alias("is_valid")
    return all_rows.select(
        F.lit(export.name).alias("table_name"), "row_id", is_valid, "reasons"
    )


def query_quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Validate both exports and return each row's status with any rejection reasons."""
    return quarantine_rows(*read_exports(spark, folder), create_temp_folder(spark))
