"""Strict parsing of untrusted JSON, once per row, preserving the original text of numbers.

Spark would parse a number as a double and lose track of whether a member was a string. To avoid this, each
value is first tagged: the number ``1.50`` becomes the string ``"1.50:"``, and the string ``"a"`` becomes ``":a"``.
A *member* is such a tagged value, ``true``, ``false``, or the JSON text of an object or array of tagged values.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from dealflow.functions.columns import evaluate_once

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_MEMBER_NAME_PATTERN = rf'"{_STRING_BODY_PATTERN}"(?=\s*+:)'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Each match is anchored to the end of the previous one, so string contents are never mistaken for other tokens.
_PLAIN_VALUE_PATTERN = rf'\G((?:[^"0-9-]++|{_MEMBER_NAME_PATTERN})*+)(?:"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN})(?=\s*+[,}}\]]))'
_TAGGED_VALUE_PATTERN = rf'\G((?:[^"]++|{_MEMBER_NAME_PATTERN})*+)(?:("):({_STRING_BODY_PATTERN}")|"({_NUMBER_PATTERN}):")'

# A random field name that won't collide with any in the input.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def with_json_object(
    df: DataFrame, json_col: str, output_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Parse ``json_col`` into a struct of the named members, or null unless it is exactly one JSON object.

    For duplicate member names, the last value is used. Spark's parser stops after the first value and ignores
    trailing content. The text is therefore wrapped in an array followed by a sentinel, which is parsed as the
    second element only if the text was one complete value.
    """
    tagged = F.regexp_replace(json_col, _PLAIN_VALUE_PATTERN, '$1"$3:$2"')
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        tagged,
        F.lit(f',{{"{_SENTINEL_FIELD}":""}}]}}'),
    )
    schema = (
        StructType()
        .add(
            _SENTINEL_FIELD, ArrayType(_string_schema([*field_names, _SENTINEL_FIELD]))
        )
        .add("broken", StringType())
    )
    starts_with_brace = F.ltrim(json_col, F.lit(" \t\r\n")).startswith("{")
    parsed = df.withColumn(
        output_col,
        evaluate_once(
            F.when(
                starts_with_brace, F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
            )
        ),
    )

    items = F.col(output_col)[_SENTINEL_FIELD]
    is_valid = (
        F.col(output_col)["broken"].isNull()
        & F.get(items, 1)[_SENTINEL_FIELD].isNotNull()
    )
    return parsed.withColumn(output_col, F.when(is_valid, F.get(items, 0)))


def member_struct(member: Column, field_names: Sequence[str]) -> Column:
    """Parse a member into a struct of the named fields if it is an object, otherwise return null."""
    return F.when(
        member.startswith("{"), F.from_json(member, _string_schema(field_names))
    )


def member_string(member: Column) -> Column:
    """Return a member's unescaped text if it is a string, otherwise null."""
    return F.when(member.startswith(":"), F.substr(member, F.lit(2)))


def member_number(member: Column) -> Column:
    """Return a member's original text if it is a number, otherwise null."""
    return F.when(
        member.endswith(":") & ~member.startswith(":"),
        F.substring_index(member, ":", 1),
    )


def member_text(member: Column) -> Column:
    """Return a member as text: strings unescaped, other values as JSON, and null if it is missing or null."""
    return F.coalesce(
        member_string(member),
        member_number(member),
        F.regexp_replace(member, _TAGGED_VALUE_PATTERN, "$1$2$3$4"),
    )


def _string_schema(field_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in field_names])
