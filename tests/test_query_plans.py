"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from dealflow.catalog import discover_queries
from dealflow.reports.expansion import expansion_queue
from dealflow.sources.tables import read_warehouse
from tests.support import count_rows_read, sample_folder

QUERIES = discover_queries()
READ_ONLY_PACKAGES = ("reports", "measures", "analysis", "quality")

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, boundary_folder, capsys):
    def explain(name):
        QUERIES[name](spark, boundary_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__.split(".")[1] in READ_ONLY_PACKAGES
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    ["sales_velocity", "expansion_queue", "icp_score_validation", "measure_cube"],
)
def test_each_table_is_scanned_once_with_column_pruning_and_no_forced_broadcast(
    plan_of, name
):
    plan = plan_of(name)
    assert plan.count("ReadSchema") == 2
    assert "bdr_ai_snippet" not in plan and "BroadcastExchange" not in plan


def test_expansion_queue_pushes_down_filters_and_limits_before_shuffle(plan_of):
    plan = plan_of("expansion_queue")
    assert re.search(
        r"PushedFilters:.*EqualTo\(deal_stage,Closed Won\).*GreaterThan\(expansion_signal_score",
        plan,
    )
    assert re.search(r"row_number\(\), 25, Partial", plan)
    assert "TakeOrderedAndProject" in plan


def test_expansion_queue_is_lazily_evaluated(boundary):
    accounts_df, deals_df = (
        df.where(F.raise_error("ran too early").isNull()) for df in boundary
    )
    assert "expansion_rank" in expansion_queue(accounts_df, deals_df).columns


def test_fingerprints_read_little_more_than_three_full_scans(spark, tmp_path):
    folder = sample_folder("sf0.1")
    rows_read = count_rows_read(
        spark,
        tmp_path,
        lambda: QUERIES["warehouse_fingerprints"](spark, folder).collect(),
    )
    assert rows_read < 3.05 * sum(df.count() for df in read_warehouse(spark, folder))


@pytest.mark.parametrize(
    ("name", "levels"), [("writeback_audit", 1), ("read_lead_payloads", 2)]
)
def test_each_level_of_json_is_parsed_once_per_row(plan_of, name, levels):
    assert plan_of(name).count("from_json(") == levels
