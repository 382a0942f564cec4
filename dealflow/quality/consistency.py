"""Consistency checks for stored deals that pass import validation but look anomalous."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.domain import PRICE_BANDS, PROBABILITY_BANDS, SNAPSHOT_TIME
from dealflow.functions.columns import translate
from dealflow.functions.dates import MICROS_PER_DAY, DateOrDatetime
from dealflow.functions.deals import age_days, age_micros, has_close_date, is_decided
from dealflow.functions.exact import MONEY_TYPE, safe_divide, widen_integer
from dealflow.sources.tables import read_table

Bands = Mapping[str, tuple[Decimal | int, Decimal | int]]


def check_deal_bands(
    deals: DataFrame,
    price_bands: Bands = PRICE_BANDS,
    probability_bands: Bands = PROBABILITY_BANDS,
) -> DataFrame:
    """Return one warning per price or probability outside its band, or close date inconsistent with the stage.

    Price bands are per tier and probability bands per stage. Tiers and stages without a band skip that check.
    """
    conditions = {
        "price_band": _is_outside_band("arr_value", "contract_tier", price_bands),
        "probability_band": _is_outside_band(
            "win_probability", "deal_stage", probability_bands
        ),
        "closed_without_date": is_decided() & ~has_close_date(),
        "open_with_date": ~is_decided() & has_close_date(),
    }
    warnings = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    exploded = deals.select(
        "deal_id", F.explode(warnings).alias("warning"), "deal_stage", "contract_tier"
    )
    return exploded.where(F.col("warning").isNotNull())


def reconcile_closed_definitions(
    deals: DataFrame, as_of: DateOrDatetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare closed-by-date with closed-by-stage, and exact age with calendar age, for each tier.

    These are the two reasons why a report and a dashboard card can show different numbers.
    """
    closed_by_date = has_close_date()
    closed_by_stage = is_decided()
    price = F.col("arr_value")
    avg_exact_age = (
        safe_divide(
            F.sum(widen_integer(age_micros(as_of))), F.count_if(~closed_by_date)
        )
        / MICROS_PER_DAY
    )
    return deals.groupBy("contract_tier").agg(
        F.count_if(closed_by_date).alias("closed_by_date"),
        F.count_if(closed_by_stage).alias("closed_by_stage"),
        F.count_if(closed_by_date & ~closed_by_stage).alias("date_only"),
        F.count_if(closed_by_stage & ~closed_by_date).alias("stage_only"),
        F.sum(F.when(~closed_by_date, price))
        .cast(MONEY_TYPE)
        .alias("open_arr_by_date"),
        F.sum(F.when(~closed_by_stage, price))
        .cast(MONEY_TYPE)
        .alias("open_arr_by_stage"),
        avg_exact_age.alias("avg_exact_age"),
        F.avg(age_days(as_of)).alias("avg_calendar_age"),
    )


def _is_outside_band(value_column: str, key_column: str, bands: Bands) -> Column:
    return translate(
        key_column,
        {name: ~F.col(value_column).between(*band) for name, band in bands.items()},
        False,
    )


def query_check_deal_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Report deals with an unusual price or probability, or a close date inconsistent with their stage."""
    return check_deal_bands(read_table(spark, folder, "deals"))


def query_reconcile_closed_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the report and dashboard definitions of closed deals and deal age."""
    return reconcile_closed_definitions(read_table(spark, folder, "deals"))
