"""A precomputed cube of the main dashboard measures, including all subtotals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from dealflow.domain import SNAPSHOT_TIME
from dealflow.functions.brackets import company_size_bracket
from dealflow.functions.dates import utc_period_start
from dealflow.measures.definitions import get_measure_components, deal_measure
from dealflow.operators.star import key_by_account_id
from dealflow.sources.tables import read_warehouse

_ACCOUNT_KEYS = ("industry", "company_size_bracket")
_DEAL_KEYS = ("contract_tier", "created_quarter")
_CUBE_MEASURES = ("weighted_arr", "won_arr", "open_arr", "win_rate")


def measure_cube(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute measures for all 16 grouping sets of industry, company size, tier and quarter; a null key means "all".

    A cube with an exact distinct count would shuffle 16 copies of every deal. Instead, deals are pre-aggregated
    by account, tier and quarter, and one row is flagged to represent the account in each coarser group.
    The flags are additive, so the cube itself runs on a small aggregated table.
    """
    measures = {
        name: deal_measure(name, SNAPSHOT_TIME)
        for name in ("deal_count", *_CUBE_MEASURES)
    }
    components = get_measure_components(measures)
    with_quarter = deals.withColumn(
        "created_quarter", utc_period_start("created_at", "quarter")
    )
    account_totals = with_quarter.groupBy("account_id", *_DEAL_KEYS).agg(
        *(F.sum(expr).alias(name) for name, expr in components.items())
    )

    flags = _distinct_account_flags()
    attributes = key_by_account_id(
        accounts, "industry", company_size_bracket().alias("company_size_bracket")
    )
    keys = (*_ACCOUNT_KEYS, *_DEAL_KEYS)
    sum_exprs = [F.sum(name).alias(name) for name in (*components, *flags)]
    base_totals = (
        account_totals.withColumns(flags)
        .join(attributes, "account_id")
        .groupBy(*keys)
        .agg(*sum_exprs)
    )

    all_tiers, all_quarters = (F.col(key).isNull() for key in _DEAL_KEYS)
    account_count = (
        F.when(all_tiers & all_quarters, F.col("once_overall"))
        .when(all_tiers, F.col("once_per_quarter"))
        .when(all_quarters, F.col("once_per_tier"))
        .otherwise(F.col("once_per_cell"))
    )
    measure_columns = [measures[name].from_sums(name) for name in _CUBE_MEASURES]
    cube = base_totals.cube(*keys).agg(*sum_exprs)
    return cube.select(
        *keys, "deal_count", account_count.alias("account_count"), *measure_columns
    )


def _distinct_account_flags() -> dict[str, Column]:
    """Build 0/1 flags that mark one row per account in each group. An account has at most tiers * quarters rows."""
    by_tier = Window.partitionBy("account_id").orderBy(
        "contract_tier", "created_quarter"
    )
    by_quarter = Window.partitionBy("account_id").orderBy(
        "created_quarter", "contract_tier"
    )

    def flag_first_row(key: str, window: WindowSpec) -> Column:
        return (~F.lag(key).over(window).eqNullSafe(F.col(key))).cast("int")

    return {
        "once_per_cell": F.lit(1),
        "once_overall": flag_first_row("account_id", by_tier),
        "once_per_tier": flag_first_row("contract_tier", by_tier),
        "once_per_quarter": flag_first_row("created_quarter", by_quarter),
    }


def query_measure_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main measures for every combination of industry, company size, tier and quarter, with subtotals."""
    return measure_cube(*read_warehouse(spark, folder))
