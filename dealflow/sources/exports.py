"""Read and write CSV, JSON Lines and Parquet, and cast spreadsheet exports to the warehouse schemas."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dealflow.functions.parsing import parse_as
from dealflow.sources.schemas import ACCOUNTS, DEALS, ID, SCHEMAS, TEXT
from dealflow.sources.scratch import create_temp_folder
from dealflow.sources.tables import read_table

FILE_FORMATS = ("csv", "json", "parquet")
# The column that holds the raw text of a malformed record.
CORRUPT_RECORD_COLUMN = "broken_line"

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}
# RFC 4180 with a header. An unquoted empty field is null and a quoted one is an empty string.
_CSV = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"csv": _CSV, "json": _TIMESTAMP_OPTIONS, "parquet": {}}
# Spark reads even a quoted field as null if it equals ``nullValue``, so use a sentinel that matches no real data.
_READ_OPTIONS = {
    **_WRITE_OPTIONS,
    "csv": {**_CSV, "enforceSchema": "false", "nullValue": uuid.uuid4().hex},
}


def write_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` to a new folder, preserving nulls, empty strings, whitespace and line breaks."""
    df.write.format(_validate_file_format(file_format)).options(
        **_WRITE_OPTIONS[file_format]
    ).save(path)


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    splittable: bool = False,
) -> DataFrame:
    """Read files with an explicit schema.

    CSV is read in multiline mode, with one task per file. Set ``splittable`` if no value spans multiple lines.
    """
    reader = (
        spark.read.format(_validate_file_format(file_format))
        .options(**_READ_OPTIONS[file_format])
        .schema(schema)
    )
    return reader.load(
        path,
        multiLine=file_format == "csv" and not splittable,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )


def read_export(
    spark: SparkSession,
    path: str,
    file_format: str,
    table: str,
    splittable: bool = False,
) -> DataFrame:
    """Read a raw export, adding the corrupt record column ``broken_line`` for CSV and JSON.

    That column holds the text of records that are truncated, have the wrong field count or have a non-numeric id.
    """
    corrupt_record_fields = (
        [] if file_format == "parquet" else [StructField(CORRUPT_RECORD_COLUMN, TEXT)]
    )
    return read_files(
        spark,
        path,
        file_format,
        StructType([*SCHEMAS[table], *corrupt_record_fields]),
        splittable,
    )


def _validate_file_format(file_format: str) -> str:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the file format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    return file_format


def cast_field(field: StructField) -> Column:
    """Trim and cast an export column to its warehouse type, or null if invalid. Ids and strings are unchanged."""
    return (
        F.col(field.name)
        if field.dataType in (ID, TEXT)
        else parse_as(F.trim(field.name), field.dataType)
    )


def cast_export(export: DataFrame, schema: StructType) -> DataFrame:
    """Cast an export to ``schema``, keeping its ``row_id``. No rows are dropped."""
    return export.select(
        "row_id", *(cast_field(field).alias(field.name) for field in schema)
    )


def scan_accounts(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> DataFrame:
    """Read an account export and cast it to the warehouse schema."""
    return cast_export(
        read_files(spark, path, file_format, SCHEMAS["account_imports"]), ACCOUNTS
    )


def scan_deals(spark: SparkSession, path: str, file_format: str = "json") -> DataFrame:
    """Read a deal export and cast it to the warehouse schema."""
    return cast_export(
        read_files(spark, path, file_format, SCHEMAS["deal_imports"]), DEALS
    )


def query_scan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the account export as CSV and read it back into typed columns."""
    path = f"{create_temp_folder(spark)}/accounts"
    write_files(read_table(spark, folder, "account_imports"), path, "csv")
    return scan_accounts(spark, path, "csv")


def query_scan_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deal export as JSON Lines and read it back into typed columns."""
    path = f"{create_temp_folder(spark)}/deals"
    write_files(read_table(spark, folder, "deal_imports"), path, "json")
    return scan_deals(spark, path, "json")
