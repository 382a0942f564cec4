"""JDBC import and export of the warehouse tables."""

import json
import uuid
from collections.abc import Mapping
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators.star import denormalize_warehouse
from dealflow.session import runs_in_one_process
from dealflow.sources.schemas import SCHEMAS, conform_to_schema
from dealflow.sources.scratch import create_temp_folder
from dealflow.sources.tables import read_warehouse, replace_warehouse

URL_SETTING = "spark.dealflow.database.url"
OPTIONS_SETTING = "spark.dealflow.database.secretOptions"
MICROS_SETTING = "spark.dealflow.database.instantsAsMicros"
REPLACE_SETTING = "spark.dealflow.database.replace"

# Load accounts first so that a foreign key from deals to accounts is never violated.
_TABLES = ("accounts", "deals")
_ROWS_PER_ROUND_TRIP = "10000"


@dataclass(frozen=True)
class Database:
    """A JDBC database containing the ``accounts`` and ``deals`` tables.

    ``options`` are Spark JDBC options, such as ``user`` and ``password``. ``connections`` limits the
    number of concurrent connections per table.

    Set ``instants_as_micros`` to store timestamps as epoch microseconds if the database's timestamps have no
    time zone. JDBC would otherwise write local times, which are ambiguous when daylight saving time ends.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    table_prefix: str = ""
    instants_as_micros: bool = False

    def write_warehouse(
        self, accounts: DataFrame, deals: DataFrame, append: bool = False
    ) -> None:
        """Create and load both tables, or insert into existing ones if ``append`` is set. Never drops data.

        Each task commits independently. A rerun fails on the primary keys instead of inserting duplicates.
        """
        for name, rows in zip(_TABLES, (accounts, deals), strict=True):
            if not append:
                self._create(rows, name, name)
            self._fill(rows, name, name)

    def replace_warehouse(self, accounts: DataFrame, deals: DataFrame) -> None:
        """Overwrite the rows of both tables, creating the tables if needed. Safe to interrupt and retry.

        Rows are loaded into staging tables and swapped in within one transaction, preserving grants and views.
        """
        spark = accounts.sparkSession
        staging_suffix = f"_load_{uuid.uuid4().hex[:12]}"
        with ExitStack() as cleanup:
            for name, rows in zip(_TABLES, (accounts, deals), strict=True):
                self._create(rows, name, name, exist_ok=True)
                self._create(rows, name, name + staging_suffix)
                cleanup.callback(
                    self._transact,
                    spark,
                    f"DROP TABLE {self.table_prefix}{name}{staging_suffix}",
                )
                self._fill(rows, name, name + staging_suffix)

            deletes, inserts = [], []
            for name in _TABLES:
                table, columns = self.table_prefix + name, ", ".join(
                    f'"{column}"' for column in SCHEMAS[name].names
                )
                deletes.insert(0, f"DELETE FROM {table}")
                inserts.append(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {table}{staging_suffix}"
                )
            self._transact(spark, *deletes, *inserts)

    def read_warehouse(self, spark: SparkSession) -> list[DataFrame]:
        """Read both tables, range-partitioned by primary key. Every Spark action queries the database again."""
        return [self._read(spark, name) for name in _TABLES]

    def _create(
        self, rows: DataFrame, name: str, table: str, exist_ok: bool = False
    ) -> None:
        """Create an empty ``table`` with the schema and primary key of ``name``. Spark chooses the column types."""
        key = _get_primary_key(name)
        non_null_key = F.coalesce(key, F.lit(0))
        empty_df = self._as_stored(rows.limit(0), name).withColumn(key, non_null_key)
        try:
            empty_df.write.format("jdbc").options(**self._options(table)).save()
        except AnalysisException as error:
            if not (exist_ok and "already exists" in str(error)):
                raise
        else:
            self._transact(
                rows.sparkSession,
                f'ALTER TABLE {self.table_prefix}{table} ADD PRIMARY KEY ("{key}")',
            )

    def _fill(self, rows: DataFrame, name: str, table: str) -> None:
        key = _get_primary_key(name)
        partitioned = (
            self._as_stored(rows, name)
            .repartition(self.connections, key)
            .sortWithinPartitions(key)
        )
        partitioned.write.format("jdbc").options(
            **self._options(table, batchsize=_ROWS_PER_ROUND_TRIP)
        ).mode("append").save()

    def _as_stored(self, rows: DataFrame, name: str) -> DataFrame:
        rows = conform_to_schema(rows, name)
        return (
            rows.withColumn("created_at", F.unix_micros("created_at"))
            if self.instants_as_micros
            else rows
        )

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements in a single database transaction."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _read(self, spark: SparkSession, name: str) -> DataFrame:
        key = _get_primary_key(name)
        bounds_query = f'(SELECT MIN("{key}") AS lowest, MAX("{key}") AS highest FROM {self.table_prefix}{name}) span'
        min_id, max_id = (
            spark.read.format("jdbc")
            .options(**self._options(name, dbtable=bounds_query))
            .load()
            .first()
        )
        partition_options = {
            "partitionColumn": key,
            "lowerBound": str(min_id or 0),
            "upperBound": str(max_id or 0),
            "numPartitions": str(self.connections),
        }
        rows = (
            spark.read.format("jdbc")
            .options(
                **self._options(
                    name, fetchsize=_ROWS_PER_ROUND_TRIP, **partition_options
                )
            )
            .load()
        )
        if self.instants_as_micros:
            rows = rows.withColumn("created_at", F.timestamp_micros("created_at"))
        return conform_to_schema(rows, name)

    def _options(self, name: str, **extra_options: str) -> dict[str, str]:
        return {
            "url": self.url,
            "dbtable": f"{self.table_prefix}{name}",
            **extra_options,
            **self.options,
        }


def _get_primary_key(table: str) -> str:
    return SCHEMAS[table].names[0]


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by ``spark.dealflow.database.*``, or ``None`` if no URL is set."""
    url = spark.conf.get(URL_SETTING, None)
    if not url:
        return None
    options = json.loads(spark.conf.get(OPTIONS_SETTING, "{}"))
    return Database(
        url,
        options,
        instants_as_micros=spark.conf.get(MICROS_SETTING, "false") == "true",
    )


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an embedded database for local testing, using the Apache Derby bundled with Spark.

    Raises ``RuntimeError`` on a cluster, because the database is only accessible from this JVM.
    """
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"executors can't reach an embedded database; set {URL_SETTING}"
        )
    derby_home = urlparse(create_temp_folder(spark)).path
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{derby_home}/derby.log"
    )
    # Derby can't compare the CLOB columns used for strings, and concurrent writers contend for the table's last page.
    options = {"pushDownPredicate": "false"}
    return Database(
        f"jdbc:derby:{derby_home}/warehouse;create=true",
        options,
        connections=2,
        instants_as_micros=True,
    )


def query_exchange_with_database(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip both tables through the configured database (or an embedded one) and denormalize them."""
    database = get_configured_database(spark) or create_embedded_database(spark)
    load = (
        database.replace_warehouse
        if spark.conf.get(REPLACE_SETTING, "") == "true"
        else database.write_warehouse
    )
    load(*read_warehouse(spark, folder))
    return denormalize_warehouse(
        *replace_warehouse(*database.read_warehouse(spark), create_temp_folder(spark))
    )
