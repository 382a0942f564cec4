"""Boundary tests for data quality checks and analyses, using small inputs and hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from dealflow.catalog import discover_queries
from tests.support import (
    account,
    parse_utc,
    make_deal,
    make_event,
    response,
    rows_of,
    update,
    write_test_tables,
)

QUERIES = discover_queries()
NEW_YEAR = date(2026, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *columns, **tables):
        return rows_of(
            QUERIES[name](spark, write_test_tables(tmp_path, **tables)), *columns
        )

    return run_query


def day(offset):
    """Return the date ``offset`` days after the test deals' creation date."""
    return NEW_YEAR + timedelta(days=offset)


def make_account_rows(*overrides):
    defaults = {
        "company_name": "Alder",
        "industry": "",
        "employee_count": "5",
        "icp_score": "80",
    }
    return _make_rows("lead_id", defaults, overrides)


def make_deal_rows(*overrides):
    defaults = {
        "account_id": 1,
        "deal_stage": "Proposal",
        "contract_tier": "Scale",
        "arr_value": "1",
    }
    return _make_rows(
        "deal_id",
        defaults | {"win_probability": "1", "expansion_signal_score": "0"},
        overrides,
    )


def _make_rows(key_column, defaults, overrides):
    created_at = {"created_at": "2025-01-01T00:00:00Z"}
    return [
        {"row_id": i, key_column: i} | defaults | created_at | override
        for i, override in enumerate(overrides, 1)
    ]


def test_not_null_check_flags_only_nulls_in_required_columns(run):
    accounts = make_account_rows(
        {"company_name": " ", "industry": "n/a"}, {"lead_id": None, "icp_score": None}
    )
    assert run(
        "check_not_null",
        account_imports=accounts,
        deal_imports=make_deal_rows({}, {"account_id": None}),
    ) == [
        ("account_imports", 2, "icp_score", None),
        ("account_imports", 2, "lead_id", None),
        ("deal_imports", 2, "account_id", 2),
    ]


def test_type_check_boundary_values(run):
    cases = {
        "company_name": ("🙂" * 120, "a" * 120 + " "),
        "created_at": ("2024-02-29T23:59:59.123456-11:30", "2025-02-29T00:00:00Z"),
        "employee_count": (" +2147483647 ", "2147483648"),
        "icp_score": ("999.994", "999.995"),
    }
    accounts = make_account_rows(
        *({column: value} for column, values in cases.items() for value in values)
    )
    deals = make_deal_rows(
        {"close_date": ""}, {"arr_value": "1e3"}, {"win_probability": "9.9994"}
    )
    assert run("check_types", account_imports=accounts, deal_imports=deals) == [
        *(
            ("account_imports", 2 * i, column, invalid)
            for i, (column, (_, invalid)) in enumerate(cases.items(), 1)
        ),
        ("deal_imports", 1, "close_date", ""),
        ("deal_imports", 2, "arr_value", "1e3"),
    ]


def test_range_check_applies_after_rounding(run):
    accounts = make_account_rows(
        *({"icp_score": text} for text in ("100.004", "100.005", "1000")),
        {"employee_count": "0"},
    )
    deals = make_deal_rows(
        {"arr_value": "-0.004"}, {"arr_value": "-0.005"}, {"win_probability": " 1.0005"}
    )
    assert run("check_ranges", account_imports=accounts, deal_imports=deals) == [
        ("account_imports", 2, "icp_score", "100.005"),
        ("account_imports", 4, "employee_count", "0"),
        ("deal_imports", 2, "arr_value", "-0.005"),
        ("deal_imports", 3, "win_probability", " 1.0005"),
    ]


def test_allowed_values_check_requires_exact_match(run):
    deals = make_deal_rows(
        {"deal_stage": "closed won", "contract_tier": "Scale "},
        {"deal_stage": None},
        {},
    )
    assert run("check_allowed_values", deal_imports=deals) == [
        (1, "contract_tier", 1, "Scale "),
        (1, "deal_stage", 1, "closed won"),
    ]


def test_primary_key_check_marks_duplicates_identical_only_if_raw_values_match(run):
    accounts = make_account_rows(
        {},
        {"lead_id": 1},
        {},
        {"lead_id": 3, "bdr_ai_snippet": ""},
        *[{"lead_id": None}] * 2,
    )
    deals = make_deal_rows({}, {"deal_id": 1, "arr_value": "1.0"}, {"deal_id": 1})
    assert run("check_primary_key", account_imports=accounts, deal_imports=deals) == [
        ("account_imports", 1, 2, 1, 2, True),
        ("account_imports", 3, 2, 3, 4, False),
        ("deal_imports", 1, 3, 1, 3, False),
    ]


def test_foreign_key_check_matches_invalid_accounts_and_finds_orphans_despite_null_ids(
    run,
):
    accounts = make_account_rows({"icp_score": "junk"}, {"lead_id": None})
    deals = make_deal_rows({}, {"account_id": 2}, {"account_id": None})
    assert run("check_foreign_key", account_imports=accounts, deal_imports=deals) == [
        (2, 2, 2)
    ]


def test_deal_band_bounds_are_inclusive(run):
    deals = [
        make_deal(1, arr_value=60_000, close_date=day(1)),
        make_deal(2, arr_value=60_000.01, win_probability=0.999),
        make_deal(3, deal_stage="Paused", contract_tier="Gold", close_date=day(1)),
    ]
    assert run("check_deal_bands", "deal_id", "warning", deals=deals) == [
        (2, "closed_without_date"),
        (2, "price_band"),
        (2, "probability_band"),
        (3, "open_with_date"),
    ]


def test_cohort_conversion_includes_wins_on_last_day_of_each_window(run):
    accounts = [
        account(lead_id, icp_score=75, created_at=parse_utc("2026-01-01T23:59"))
        for lead_id in range(1, 8)
    ]
    won_deals = [
        make_deal(i, i, close_date=day(days))
        for i, days in enumerate((90, 91, 180, 181), 1)
    ]
    deals = [
        *won_deals,
        make_deal(5, 5),
        make_deal(6, 6, deal_stage="Closed Lost", close_date=day(1)),
    ]
    assert run("cohort_conversion", accounts=accounts, deals=deals) == [
        (NEW_YEAR, "3. 75+ (BDR priority)", 7, 6, 5, 1, 3, 150_000, 5 / 7)
    ]


def test_icp_threshold_is_inclusive(run):
    accounts = [account(1, icp_score=74.99), account(2, icp_score=75)]
    deals = [
        make_deal(1, 1, arr_value=30),
        make_deal(2, 2, arr_value=10),
        make_deal(3, 2, deal_stage="Closed Lost"),
        make_deal(4, 99),
    ]
    sweep = run("icp_threshold_sweep", accounts=accounts, deals=deals)
    assert len(sweep) == 101
    assert sweep[74:77] == [
        (74, 2, 3, 2, 2 / 3, 1, 1),
        (75, 1, 2, 1, 0.5, 0.5, 0.25),
        (76, 0, 0, 0, None, 0, 0),
    ]


def test_deal_is_stale_only_when_older_than_p90_cycle_length(run):
    closed_deals = [make_deal(days, close_date=day(days)) for days in range(1, 11)]
    open_deals = [
        make_deal(11, created_at=parse_utc("2026-06-22")),
        make_deal(12, created_at=parse_utc("2026-06-21T23:59")),
    ]
    deals = [*closed_deals, *open_deals, make_deal(13, contract_tier="Scale")]
    assert run("stale_open_deals", accounts=[account(1)], deals=deals) == [
        (12, "Freight", "Growth", "Closed Won", 30_000, 10, 9)
    ]


def test_open_arr_history_includes_creation_date_and_excludes_close_date(run):
    deals = [
        make_deal(1, close_date=day(2)),
        make_deal(2, close_date=day(0)),
        make_deal(3, arr_value=5, created_at=parse_utc("2026-01-02")),
    ]
    history = run(
        "open_arr_history",
        "snapshot_date",
        "open_deals",
        "open_arr",
        "avg_days_open",
        deals=deals,
    )
    assert (len(history), history[-1]) == (547, (date(2026, 7, 1), 1, 5, 180))
    assert history[364:368] == [
        (day(-1), 0, 0, None),
        (day(0), 1, 30_000, 0),
        (day(1), 2, 30_005, 0.5),
        (day(2), 1, 5, 1),
    ]


def test_time_to_close_curve_right_censors_open_deals(run):
    closed_deals = [
        make_deal(deal_id, close_date=day(days))
        for deal_id, days in enumerate((-1, 0, 10, 181), 1)
    ]
    deals = [
        *closed_deals,
        make_deal(5, close_date=day(182)),
        make_deal(6, created_at=parse_utc("2026-06-21")),
    ]
    curve = run(
        "time_to_close_curve",
        "day_number",
        "at_risk",
        "closed_deals",
        "still_open",
        deals=deals,
    )
    assert curve == [
        (0, 5, 1, pytest.approx(0.8)),
        (10, 4, 1, pytest.approx(0.6)),
        (181, 2, 1, pytest.approx(0.3)),
    ]


def test_only_first_win_per_account_is_new_business(run):
    deals = [
        make_deal(2, arr_value=1, close_date=date(2026, 3, 31)),
        make_deal(3, arr_value=20, close_date=date(2026, 3, 31)),
        make_deal(1, arr_value=300, close_date=date(2026, 4, 1)),
        make_deal(4, arr_value=4000),
    ]
    assert run("quarterly_bookings", deals=deals) == [
        (NEW_YEAR, "Growth", 1, 1, 1, 20, 21),
        (date(2026, 4, 1), "Growth", 0, 1, 0, 300, 321),
    ]


def test_upgrade_window_is_1_to_365_days_after_close(run):
    base_deals = [
        make_deal(deal_id, close_date=day(-days))
        for deal_id, days in enumerate((0, 1, 365, 366), 1)
    ]
    deals = [
        *base_deals,
        make_deal(5, 2, expansion_signal_score=80, close_date=day(-1)),
    ]
    deals.append(make_deal(6, contract_tier="Enterprise", close_date=day(0)))
    assert run("expansion_signal_validation", deals=deals) == [
        ("Growth", False, 1, 0, 0, None),
        ("Growth", True, 4, 2, 0.5, 183),
    ]


def test_forecast_accuracy_uses_latest_version_of_each_deal(run):
    deals = [
        make_deal(deal_id, deal_stage="Proposal", arr_value=100, win_probability=0.25)
        for deal_id in (1, 2, 3, 4)
    ]
    updates = [
        update(1, 1, day=9, arr_value=70),
        update(2, 1, day=8, deal_stage="Closed Lost"),
        update(3, 2, day=5),
        update(4, 2, day=5, deal_stage="Closed Lost"),
        update(5, 3, day=5, deal_stage="Negotiation"),
    ]
    assert run("forecast_accuracy", deals=deals, deal_updates=updates * 2) == [
        ("Growth", "Proposal", 4, 2, 1, 50, 70, (0.75**2 + 0.25**2) / 2)
    ]


def test_route_changes_are_counted_between_valid_responses_across_events(run):
    event_scores = [
        (1, 74.995),
        (2, 74.99),
        (1, "No idea."),
        (1, 50),
        (2, 49.99),
        (99, 80),
        (3, 80),
    ]
    responses = [
        response(response_id, *event_score)
        for response_id, event_score in enumerate(event_scores, 1)
    ]
    events = [make_event(1), make_event(1), make_event(2), make_event(3, contact_id=2)]
    assert run(
        "rescoring_stability", lead_events=events, score_responses=responses
    ) == [(1, 4, Decimal("49.99"), 75, "BDR_PRIORITY", "DISQUALIFY", 2)]
