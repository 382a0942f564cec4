"""Read and publish versioned Parquet tables.

A table is stored at ``<folder>/<name>.parquet``, as one file or a folder of files. Jobs that replace tables
publish them atomically as ``<folder>/version=<n>/``, and readers use the latest version. A reader
therefore sees a consistent snapshot of accounts and deals, and a job may read the version that it replaces.

Rows appended after a table was written are stored in subfolders of the sibling ``<name>.added`` and included on read.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from dealflow.session import run_concurrently
from dealflow.sources import files
from dealflow.sources.schemas import SCHEMAS, conform_to_schema


def list_version_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the version paths under ``folder``, newest first, followed by ``folder`` itself."""
    return [
        *(
            f"{folder}/version={version}"
            for version in reversed(
                files.list_partition_numbers(spark, folder, "version")
            )
        ),
        folder,
    ]


def find_latest_version(
    spark: SparkSession, version_paths: Sequence[str], name: str
) -> str | None:
    """Return the first of ``version_paths`` that contains the table ``name``, or ``None``."""
    return next(
        (
            path
            for path in version_paths
            if files.exists(spark, f"{path}/{name}.parquet")
        ),
        None,
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read each named table from the latest version that contains it, falling back to ``folder`` itself."""
    version_paths = list_version_paths(spark, folder)

    def read_latest(name: str) -> DataFrame:
        base_path = (
            f"{find_latest_version(spark, version_paths[:-1], name) or folder}/{name}"
        )
        base_df = spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}.parquet")
        if not files.exists(spark, f"{base_path}.added"):
            return base_df
        appended_df = spark.read.schema(SCHEMAS[name]).parquet(
            f"{base_path}.added", recursiveFileLookup=True
        )
        return base_df.select(*appended_df.columns).union(appended_df)

    return [read_latest(name) for name in names]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single table with its declared schema."""
    return read_tables(spark, folder, name)[0]


def read_warehouse(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the accounts and deals tables from the same version."""
    return read_tables(spark, folder, "accounts", "deals")


def publish_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Atomically publish ``tables`` as the folder's next version and read them back."""
    version_path = files.next_partition_path(spark, folder, "version")
    with files.staged(spark, version_path) as staging_path:
        run_concurrently(
            spark,
            lambda name: tables[name].write.parquet(f"{staging_path}/{name}.parquet"),
            tables,
        )
    return [
        spark.read.schema(tables[name].schema).parquet(f"{version_path}/{name}.parquet")
        for name in tables
    ]


def replace_warehouse(
    accounts: DataFrame, deals: DataFrame, folder: str
) -> list[DataFrame]:
    """Atomically replace both warehouse tables, applying their declared schemas and column comments.

    Deals are sorted within each file by the columns that reports filter on, so that Parquet statistics
    can be used for data skipping.
    """
    tables = {
        "accounts": conform_to_schema(accounts, "accounts"),
        "deals": conform_to_schema(deals, "deals").sortWithinPartitions(
            "deal_stage", "contract_tier"
        ),
    }
    return publish_tables(accounts.sparkSession, folder, tables)
