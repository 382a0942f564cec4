from datetime import date
from decimal import Decimal

import pytest

from dealflow.reports.expansion import expansion_queue
from dealflow.reports.velocity import sales_velocity
from dealflow.reports.win_rates import icp_score_validation, win_rate_elasticity
from tests.support import account, make_deal, rows_of, table


def test_sales_velocity_in_report_order(boundary):
    assert rows_of(sales_velocity(*boundary), ordered=True) == [
        ("1. SMB (≤50)", 1, 30.0, None, None, None, None),
        ("2. Mid-Market (51-200)", 3, 40.3, 1438, "Qualification", 1, 10.0),
        ("2. Mid-Market (51-200)", 3, 40.3, 1438, "Proposal", 1, 1.3),
        ("2. Mid-Market (51-200)", 3, 40.3, 1438, "Closed Lost", 1, 5.0),
        ("3. Growth (201-1000)", 4, 0.0, None, None, None, None),
    ]


def test_deal_ages_use_as_of_date_and_may_be_negative(boundary):
    report_df = sales_velocity(*boundary, as_of=date(2026, 6, 27)).dropna()
    assert rows_of(report_df, "avg_days_open", ordered=True) == [
        (6.0,),
        (-2.8,),
        (1.0,),
    ]


def test_expansion_queue_ranks_ties_equally_and_rounds_once(boundary):
    assert rows_of(expansion_queue(*boundary), ordered=True) == [
        (
            1,
            2,
            "Birch",
            "FinTech",
            "Growth",
            25000,
            Decimal(90),
            80000,
            72000,
            date(2026, 3, 25),
        ),
        (
            1,
            3,
            "Birch",
            "FinTech",
            "Growth",
            33000,
            Decimal(100),
            72000,
            72000,
            date(2026, 3, 24),
        ),
        (
            3,
            10,
            "Dogwood",
            "DevTools",
            "Starter",
            9001,
            Decimal("80.01"),
            30000,
            24003,
            date(2026, 4, 15),
        ),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("orphan_count", [0, 9, 10, 40])
def test_expansion_queue_breaks_ties_by_id_and_excludes_orphan_deals(
    spark, orphan_count
):
    orphan_deals = [make_deal(100 + i, 99, arr_value=1) for i in range(orphan_count)]
    deals_df = table(
        spark,
        "deals",
        [*(make_deal(deal_id) for deal_id in range(40, 0, -1)), *orphan_deals],
    )
    queue_df = expansion_queue(
        table(spark, "accounts", [account(1)]), deals_df, length=3
    )
    assert rows_of(queue_df, "expansion_rank", "deal_id") == [(1, 1), (1, 2), (1, 3)]


def test_expansion_queue_accepts_custom_thresholds(boundary):
    queue_df = expansion_queue(*boundary, min_signal=79.99, targets={"Scale": 100_000})
    assert rows_of(queue_df, "deal_id", "weighted_expansion_value") == [(7, 20_000)]


def test_win_rate_elasticity_compares_against_overall_tier_rate(boundary):
    assert rows_of(win_rate_elasticity(boundary[1]), ordered=True) == [
        ("Enterprise", "4. €150K+", 1, 1, 0, 100.0, 150000, 0.0),
        ("Growth", "1. <€25K", 1, 0, 1, 0.0, None, -66.7),
        ("Growth", "2. €25K-€75K", 2, 2, 0, 100.0, 29000, 33.3),
        ("Scale", "3. €75K-€150K", 2, 1, 1, 50.0, 75000, 0.0),
        ("Starter", "1. <€25K", 2, 1, 1, 50.0, 9001, -16.7),
        ("Starter", "2. €25K-€75K", 1, 1, 0, 100.0, 39000, 33.3),
    ]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([(31, 10), (84, 50), (59, 39)], [(32.3, 0.57), (59.5, 1.05), (66.1, 1.16)]),
        ([(2, 0), (1, 0), (1, 0)], [(0.0, None)] * 3),
    ],
)
def test_icp_score_validation_computes_win_rate_and_lift(spark, counts, expected):
    accounts = [
        account(band, icp_score=score) for band, score in enumerate([10, 60, 90])
    ]
    deals = [
        make_deal(
            100 * band + i,
            band,
            deal_stage="Closed Won" if i < won_count else "Closed Lost",
        )
        for band, (closed_count, won_count) in enumerate(counts)
        for i in range(closed_count)
    ]
    report_df = icp_score_validation(
        table(spark, "accounts", accounts), table(spark, "deals", deals)
    )
    assert (
        rows_of(report_df, "win_rate_pct", "lift_vs_overall", ordered=True) == expected
    )
