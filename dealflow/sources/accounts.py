"""Incremental inserts into the accounts table used by the reports, without rewriting it."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dealflow.operators.numbering import number_rows
from dealflow.sources import files
from dealflow.sources.schemas import ID, conform_to_schema
from dealflow.sources.tables import (
    find_latest_version,
    publish_tables,
    read_table,
    list_version_paths,
)


class AccountStore:
    """The accounts table of a ``warehouse``, compacted into a new version after ``compact_every`` appends."""

    def __init__(
        self, spark: SparkSession, warehouse: str, compact_every: int = 100
    ) -> None:
        self.spark = spark
        self.warehouse = warehouse
        self.compact_every = compact_every

    def read(self) -> DataFrame:
        """Read all accounts from the table used by the reports."""
        return read_table(self.spark, self.warehouse, "accounts")

    def highest_id(self, known_id: int | None = None) -> int:
        """Return the maximum of ``lead_id`` and ``known_id``, or 0 if none. Skips files with no id above ``known_id``."""
        candidates = (
            self.read()
            if known_id is None
            else self.read().where(F.col("lead_id") > known_id)
        )
        return candidates.agg(
            F.coalesce(F.max("lead_id"), F.lit(known_id), F.lit(0))
        ).first()[0]

    def take_in(self, accounts: DataFrame) -> None:
        """Insert the ``accounts`` whose ids aren't already in the table, preserving their ids."""
        accounts = conform_to_schema(accounts, "accounts")
        if self._home() is None:
            publish_tables(self.spark, self.warehouse, {"accounts": accounts})
        elif not accounts.isEmpty():
            new_accounts = accounts.join(
                self.read().select("lead_id"), "lead_id", "left_anti"
            )
            if not new_accounts.isEmpty():
                self._add(new_accounts, uuid.uuid4().hex)

    def insert(
        self, leads: DataFrame, idempotency_key: str, known_id: int | None = None
    ) -> DataFrame:
        """Insert an account for each materialized lead, and return the leads with their assigned ``lead_id``.

        Ids are sequential in event order, starting after the highest stored id or ``known_id``, whichever is greater.
        Assignment and insertion are one step, so no other job can claim the ids in between. The write is skipped
        if this ``idempotency_key`` has already been used in any table version.
        """
        candidate_folders = (
            f"{version}/accounts.added/{idempotency_key}"
            for version in list_version_paths(self.spark, self.warehouse)
        )
        folder = next(
            (
                folder
                for folder in candidate_folders
                if files.exists(self.spark, folder)
            ),
            None,
        )
        if folder is None:
            folder = self._add(
                number_rows(
                    leads, "event_id", "lead_id", start=self.highest_id(known_id) + 1
                ),
                idempotency_key,
            )
        return self.spark.read.schema(
            StructType([*leads.schema, StructField("lead_id", ID)])
        ).parquet(folder)

    def _add(self, df: DataFrame, idempotency_key: str) -> str:
        append_folder = f"{self._home()}/accounts.added"
        with files.staged(
            self.spark, f"{append_folder}/{idempotency_key}"
        ) as staging_folder:
            df.write.parquet(staging_folder)
        if (
            len(files.glob_names(self.spark, f"{append_folder}/*"))
            >= self.compact_every
        ):
            publish_tables(self.spark, self.warehouse, {"accounts": self.read()})
        return f"{append_folder}/{idempotency_key}"

    def _home(self) -> str | None:
        return find_latest_version(
            self.spark, list_version_paths(self.spark, self.warehouse), "accounts"
        )
