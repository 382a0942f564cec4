"""Strict parsers for untrusted text. Malformed values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    TimestampType,
)

from dealflow.functions.columns import ColumnOrName, as_column

# Accepted format for each type. A plain Spark cast also accepts "2026-03", "1e3" or a timestamp with no time zone.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    IntegerType: _INTEGER_PATTERN,
    DecimalType: _INTEGER_PATTERN + r"(\.[0-9]+)?",
    DateType: _DATE_PATTERN,
    TimestampType: _DATE_PATTERN
    + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})",
}


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a number, date or timestamp. Decimals are rounded half away from zero and become null on overflow."""
    value = as_column(text).try_cast(data_type.simpleString())
    return F.when(is_full_match(text, _PATTERNS_BY_TYPE[type(data_type)]), value)


def parse_digits(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string of ASCII digits as ``data_type``, returning null for other input or on overflow."""
    return F.when(is_full_match(text, "[0-9]+"), as_column(text).try_cast(data_type))
