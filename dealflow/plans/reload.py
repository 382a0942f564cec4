"""Rebuilding the warehouse from spreadsheet exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dealflow.operators.numbering import number_rows
from dealflow.operators.star import denormalize_warehouse
from dealflow.quality.checks import read_exports
from dealflow.quality.quarantine import validate_accounts, validate_deals
from dealflow.session import run_concurrently
from dealflow.sources.exports import read_export
from dealflow.sources.scratch import Workspace, create_temp_folder
from dealflow.sources.tables import publish_tables, replace_warehouse


class ReloadRejectedError(Exception):
    """A strict reload found invalid rows and left the warehouse unchanged. ``bad_rows`` holds the count per table."""

    def __init__(self, bad_rows: dict[str, int]) -> None:
        super().__init__(f"load refused, bad rows: {bad_rows}")
        self.bad_rows = bad_rows


@dataclass(frozen=True)
class ReloadResult:
    """The warehouse tables and rejected rows written by a reload."""

    accounts: DataFrame
    deals: DataFrame
    rejected_accounts: DataFrame
    rejected_deals: DataFrame


def reload_warehouse(
    account_export: DataFrame, deal_export: DataFrame, target: str, strict: bool = False
) -> ReloadResult:
    """Replace the warehouse in ``target`` with the valid rows of both exports.

    Ids are reassigned from 1 in export order, and each deal is remapped to its account's new id, so the
    output is deterministic. Rejected rows and their reasons are written to ``target/rejects``.
    With ``strict``, any rejected row raises :class:`ReloadRejectedError`. The previous tables remain current
    until both new ones are complete.
    """
    with Workspace() as workspace:
        accounts = validate_accounts(account_export, workspace)
        renamed = accounts.valid.withColumnRenamed("lead_id", "account_id")
        new_accounts = workspace.store(number_rows(renamed, "row_id", "lead_id"))
        deals = validate_deals(
            deal_export, new_accounts.select("account_id", "lead_id"), workspace
        )

        rejected = {"accounts": accounts.rejected, "deals": deals.rejected}
        stored_rejects = publish_tables(
            account_export.sparkSession, f"{target}/rejects", rejected
        )
        if strict:
            reject_counts = {
                name: df.count()
                for name, df in zip(rejected, stored_rejects, strict=True)
            }
            if any(reject_counts.values()):
                raise ReloadRejectedError(reject_counts)

        new_deals = number_rows(deals.valid, "row_id", "deal_id")
        return ReloadResult(
            *replace_warehouse(new_accounts, new_deals, target), *stored_rejects
        )


def reload_from_files(
    spark: SparkSession,
    account_path: str,
    deal_path: str,
    file_format: str,
    target: str,
    strict: bool = False,
    splittable: bool = False,
) -> ReloadResult:
    """Run :func:`reload_warehouse` on exported files. Malformed lines are rejected with their raw text.

    Each export is parsed once and staged as Parquet, rebalanced across tasks even if it is a single file.
    """
    paths = {"account_imports": account_path, "deal_imports": deal_path}
    with Workspace() as workspace:

        def stage_export(name: str) -> DataFrame:
            return workspace.store(
                read_export(spark, paths[name], file_format, name, splittable).hint(
                    "rebalance"
                )
            )

        return reload_warehouse(
            *run_concurrently(spark, stage_export, paths), target, strict
        )


def query_reload_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both warehouse tables from the raw exports, and return them as one denormalized table."""
    result = reload_warehouse(*read_exports(spark, folder), create_temp_folder(spark))
    return denormalize_warehouse(result.accounts, result.deals)
