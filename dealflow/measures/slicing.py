"""Aggregate measures by any account and deal dimensions, with filters on either table."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.domain import SNAPSHOT_TIME
from dealflow.functions.brackets import (
    company_size_bracket,
    deal_size_bracket,
    icp_band,
)
from dealflow.functions.dates import DateOrDatetime, utc_period_start
from dealflow.measures.conversion import (
    conversion_ratio,
    converted_accounts,
    is_high_fit,
)
from dealflow.measures.definitions import Measure, get_measure_components, deal_measure
from dealflow.operators.star import sum_deals

CONVERSION = "icp_conversion"
DASHBOARD_MEASURES = (
    "weighted_arr",
    "avg_days_to_close",
    "avg_days_open",
    "readiness_index",
    "win_rate",
    "won_arr",
    "open_arr",
    CONVERSION,
)

# Derived dimensions available for grouping and filtering. ``created_at`` refers to the deal's column.
ACCOUNT_DIMENSIONS: dict[str, Callable[[], Column]] = {
    "company_size_bracket": company_size_bracket,
    "icp_band": icp_band,
    "account_created_at": lambda: F.col("created_at"),
}
DEAL_DIMENSIONS: dict[str, Callable[[], Column]] = {
    "deal_size_bracket": deal_size_bracket,
    "created_month": lambda: utc_period_start("created_at", "month"),
    "created_quarter": lambda: utc_period_start("created_at", "quarter"),
}

_STAGE = "deal_stage"


def slice_measures(
    accounts: DataFrame | None,
    deals: DataFrame,
    by: Sequence[str] = (),
    measures: Sequence[str] = DASHBOARD_MEASURES,
    filters: Mapping[str, Column] | None = None,
    as_of: DateOrDatetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Compute ``measures`` for each ``by`` group that has a deal, or as a single row if ``by`` is empty.

    ``filters`` maps a column name to a condition on that column. Account filters propagate to deals,
    but deal filters never propagate to accounts, so they don't reduce the denominator of
    ``icp_conversion``. That measure, ``won_arr`` and ``open_arr`` define their own stages: they ignore a
    stage filter and repeat the same value for each stage when grouped by stage.

    Accounts are joined only when grouping or filtering by an account column; otherwise deals without an
    account are included. ``accounts`` may be ``None`` if no dimension, filter or measure needs it.
    """
    filters = filters or {}
    referenced_cols = [*by, *filters]
    deals = _with_dimensions(deals, DEAL_DIMENSIONS, referenced_cols)
    account_cols = [name for name in referenced_cols if name not in deals.columns]
    if accounts is not None:
        accounts = _with_dimensions(accounts, ACCOUNT_DIMENSIONS, referenced_cols)
    elif account_cols or CONVERSION in measures:
        raise ValueError(
            f"{(account_cols or [CONVERSION])[0]} needs the accounts table"
        )

    for name, condition in filters.items():
        if name in account_cols:
            accounts = accounts.where(condition)
        elif name != _STAGE:
            deals = deals.where(condition)

    account_keys = [name for name in by if name in account_cols]
    deal_keys = [name for name in by if name not in (*account_cols, _STAGE)]
    grain = [*deal_keys, _STAGE] if _STAGE in referenced_cols else deal_keys
    deal_measures = {
        name: deal_measure(name, as_of)
        for name in ("deal_count", *measures)
        if name != CONVERSION
    }
    components = get_measure_components(deal_measures)
    if account_cols:
        sums = sum_deals(accounts, deals, components, account_keys, grain)
    else:
        sums = deals.groupBy(*grain).agg(
            *(F.sum(expr).alias(component) for component, expr in components.items())
        )
    if _STAGE in referenced_cols:
        sums = _roll_up_stages(
            sums, deal_measures, by, filters.get(_STAGE, F.lit(True))
        )

    result = sums.select(
        *by, *(measure.from_sums(name) for name, measure in deal_measures.items())
    )
    if CONVERSION in measures:
        result = with_conversion(result, accounts, deals, account_keys, deal_keys)
    return result.select(*by, *measures)


def _with_dimensions(
    df: DataFrame,
    dimensions: Mapping[str, Callable[[], Column]],
    referenced_cols: Collection[str],
) -> DataFrame:
    derived_cols = {
        name: factory()
        for name, factory in dimensions.items()
        if name in referenced_cols
    }
    return df.withColumns(derived_cols) if derived_cols else df


def _roll_up_stages(
    stage_sums: DataFrame,
    measures: Mapping[str, Measure],
    by: Sequence[str],
    stage_filter: Column,
) -> DataFrame:
    """Roll up per-stage sums to ``by``, applying ``stage_filter`` unless a measure sets ``overrides_stage``."""
    all_stages_window = Window.partitionBy(*(name for name in by if name != _STAGE))

    def sum_component(component: str, measure: Measure) -> Column:
        if not measure.overrides_stage:
            return F.sum(F.when(stage_filter, F.col(component)))
        return (
            F.sum(F.sum(component)).over(all_stages_window)
            if _STAGE in by
            else F.sum(component)
        )

    agg_exprs = [
        sum_component(col, measure).alias(col)
        for name, measure in measures.items()
        for col in measure.parts(name)
    ]
    sums = stage_sums.groupBy(*by).agg(*agg_exprs)
    return sums.where(F.col("deal_count") > 0) if by else sums


def with_conversion(
    slices: DataFrame,
    accounts: DataFrame,
    deals: DataFrame,
    account_keys: list[str],
    deal_keys: list[str],
) -> DataFrame:
    """Add ``icp_conversion`` to slices grouped by ``account_keys`` and ``deal_keys``."""
    converted = converted_accounts(accounts.drop(*deal_keys), deals, deal_keys)
    slices = _with_row_count(
        slices, accounts.where(is_high_fit()), account_keys, "high_fit_accounts"
    )
    slices = _with_row_count(
        slices, converted, account_keys + deal_keys, "converted_accounts"
    )
    return slices.withColumn(CONVERSION, conversion_ratio())


def _with_row_count(
    slices: DataFrame, df: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Add the count of matching rows in ``df`` to each slice, using a null-safe join on ``keys``."""
    if not keys:
        return slices.withColumn(output_col, df.agg(F.count("*")).scalar())
    counts = (
        df.groupBy(*keys)
        .count()
        .select(F.struct(*keys).alias("_keys"), F.col("count").alias(output_col))
    )
    return (
        slices.withColumn("_keys", F.struct(*keys))
        .join(counts, "_keys", "left")
        .drop("_keys")
    )
