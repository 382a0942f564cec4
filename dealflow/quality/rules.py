"""Validation rules for data loaded into the warehouse.

Parquet enforces no constraints, so they are defined here once and shared by the checks and the load.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dealflow.domain import STAGES, TIERS
from dealflow.sources.exports import cast_field
from dealflow.sources.schemas import ACCOUNTS, DEALS, ID, TEXT

# Warehouse column constraints: nullable columns, maximum string lengths in characters, inclusive
# ranges (``None`` for no upper bound), and allowed values.
OPTIONAL_COLUMNS = ("bdr_ai_snippet", "close_date")
MAX_LENGTHS = {
    "company_name": 120,
    "industry": 60,
    "deal_stage": 30,
    "contract_tier": 20,
}
RANGES = {
    "employee_count": (1, None),
    "icp_score": (0, 100),
    "arr_value": (0, None),
    "win_probability": (0, 1),
    "expansion_signal_score": (0, 100),
}
ALLOWED_VALUES = {"deal_stage": STAGES, "contract_tier": TIERS}


@dataclass(frozen=True)
class ExportSpec:
    """A spreadsheet export's table name, id column and target warehouse schema."""

    name: str
    id_column: str
    table: StructType


ACCOUNT_EXPORT = ExportSpec("account_imports", "lead_id", ACCOUNTS)
DEAL_EXPORT = ExportSpec("deal_imports", "deal_id", DEALS)


def with_typed_values(df: DataFrame, export: ExportSpec) -> DataFrame:
    """Add a ``typed`` struct column with each raw value cast to its warehouse type."""
    return df.withColumn(
        "typed",
        F.struct(*(cast_field(field).alias(field.name) for field in export.table)),
    )


def rule_violation_conditions(field: StructField) -> dict[str, Column]:
    """Return the violation condition for each rule on a column, to apply to :func:`with_typed_values` output.

    Rules are returned in order of precedence: ``required``, ``type``, ``range``, ``allowed``.
    """
    name = field.name
    raw, typed = F.col(name), F.col(f"typed.{name}")
    conditions = {}
    if name not in OPTIONAL_COLUMNS:
        conditions["required"] = raw.isNull()
    if name in MAX_LENGTHS:
        conditions["type"] = F.length(raw) > MAX_LENGTHS[name]
    elif field.dataType not in (ID, TEXT):
        conditions["type"] = raw.isNotNull() & typed.isNull()
    if name in RANGES:
        min_value, max_value = RANGES[name]
        conditions["range"] = (
            typed < min_value
            if max_value is None
            else ~typed.between(min_value, max_value)
        )
    if name in ALLOWED_VALUES:
        conditions["allowed"] = ~raw.isin(*ALLOWED_VALUES[name])
    return conditions
