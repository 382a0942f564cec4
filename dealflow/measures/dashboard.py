"""Tables for the dashboard's KPI cards, gauge, funnel and sales cycle chart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.domain import READINESS_TARGET, SNAPSHOT_TIME
from dealflow.functions.brackets import deal_size_bracket
from dealflow.functions.dates import DateOrDatetime
from dealflow.functions.deals import is_upgradeable, stage_order
from dealflow.measures.definitions import get_measure_components, deal_measure
from dealflow.measures.slicing import CONVERSION, slice_measures, with_conversion
from dealflow.sources.tables import read_table, read_warehouse

CARD_COLUMNS = (
    "weighted_arr",
    "win_rate",
    "avg_days_to_close",
    "avg_days_open",
    "won_arr",
    "open_arr",
)
GAUGE_COLUMNS = ("readiness_index", "readiness_gap", "readiness_healthy")

_HEADLINE_MEASURES = (*CARD_COLUMNS, "readiness_index")
_FUNNEL_MEASURES = ("deal_count", "total_arr")


def kpi_cards(deals: DataFrame, as_of: DateOrDatetime = SNAPSHOT_TIME) -> DataFrame:
    """Return a single row with the KPIs for the overview page's cards."""
    return slice_measures(None, deals, measures=CARD_COLUMNS, as_of=as_of)


def expansion_gauge(deals: DataFrame, target: float = READINESS_TARGET) -> DataFrame:
    """Return a single row with the readiness index, its gap to ``target``, and whether it exceeds the target."""
    readiness = slice_measures(
        None, deals.where(is_upgradeable()), measures=["readiness_index"]
    )
    return _with_target_comparison(readiness, target)


def deal_totals(deals: DataFrame, as_of: DateOrDatetime = SNAPSHOT_TIME) -> DataFrame:
    """Pre-aggregate measure components by stage, tier and deal size, for all tables that need no account data."""
    components = get_measure_components(
        {
            name: deal_measure(name, as_of)
            for name in (*_HEADLINE_MEASURES, *_FUNNEL_MEASURES)
        }
    )
    grouped = deals.groupBy(
        "deal_stage", "contract_tier", deal_size_bracket().alias("deal_size_bracket")
    )
    return grouped.agg(*(F.sum(expr).alias(name) for name, expr in components.items()))


def headline_metrics(
    totals: DataFrame,
    accounts: DataFrame,
    deals: DataFrame,
    target: float = READINESS_TARGET,
) -> DataFrame:
    """Return a single row with the card and gauge metrics from :func:`deal_totals`, plus the conversion rate."""
    metrics = with_conversion(
        _roll_up_totals(totals, [], _HEADLINE_MEASURES), accounts, deals, [], []
    )
    return _with_target_comparison(metrics, target).select(
        *CARD_COLUMNS, *GAUGE_COLUMNS, CONVERSION
    )


def stage_funnel(deals: DataFrame) -> DataFrame:
    """Return the deal count and ARR by current stage, in stage order."""
    return _sort_by_stage(slice_measures(None, deals, ["deal_stage"], _FUNNEL_MEASURES))


def stage_funnel_from_totals(totals: DataFrame) -> DataFrame:
    """Compute :func:`stage_funnel` from the output of :func:`deal_totals`."""
    return _sort_by_stage(_roll_up_totals(totals, ["deal_stage"], _FUNNEL_MEASURES))


def cycle_by_company_size(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute the average sales cycle length by company size, for deals with a close date."""
    metrics = slice_measures(
        accounts, deals, ["company_size_bracket"], ["dated_deals", "avg_days_to_close"]
    )
    return metrics.withColumnRenamed("dated_deals", "closed_deals")


def _roll_up_totals(
    totals: DataFrame, group_by: Sequence[str], measure_names: Sequence[str]
) -> DataFrame:
    # The snapshot time has no effect here: it only affects the component sums, which are already computed.
    measures = {name: deal_measure(name, SNAPSHOT_TIME) for name in measure_names}
    sums = totals.groupBy(*group_by).agg(
        *(
            F.sum(component).alias(component)
            for component in get_measure_components(measures)
        )
    )
    return sums.select(
        *group_by, *(measure.from_sums(name) for name, measure in measures.items())
    )


def _sort_by_stage(stage_metrics: DataFrame) -> DataFrame:
    funnel = stage_metrics.select(
        "deal_stage", stage_order().alias("stage_order"), *_FUNNEL_MEASURES
    )
    return funnel.orderBy("stage_order", "deal_stage")


def _with_target_comparison(metrics: DataFrame, target: float) -> DataFrame:
    readiness = F.col("readiness_index")
    return metrics.withColumns(
        {"readiness_gap": readiness - target, "readiness_healthy": readiness > target}
    )


def query_kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overview KPIs: weighted, won and open ARR, win rate, sales cycle length and deal age."""
    return kpi_cards(read_table(spark, folder, "deals"))


def query_expansion_gauge(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the portfolio's upsell readiness with its target."""
    return expansion_gauge(read_table(spark, folder, "deals"))


def query_stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deal count and ARR by current stage."""
    return stage_funnel(read_table(spark, folder, "deals"))


def query_cycle_by_company_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average sales cycle length by company size, to show whether larger companies take longer to close."""
    return cycle_by_company_size(*read_warehouse(spark, folder))
