"""Six synthetic accounts and twelve deals, chosen so that every expected result can be calculated by hand."""

from datetime import date

from tests.support import account, parse_utc, make_deal

ACCOUNTS = [
    account(
        lead_id,
        company_name=name,
        industry=industry,
        employee_count=employees,
        icp_score=score,
    )
    for lead_id, name, industry, employees, score in [
        (1, "Alder", "FinTech", 50, "49.99"),
        (2, "Birch", "FinTech", 51, "50"),
        (3, "Cedar", "DevTools", 200, "74.99"),
        (4, "Dogwood", "DevTools", 1000, "75"),
        (5, "Elm", "EdTech", 1001, "100"),
        (6, "Fir", "EdTech", 201, "90"),
    ]
]

DEALS = [
    make_deal(
        deal_id,
        account_id,
        deal_stage=stage,
        contract_tier=tier,
        arr_value=arr_value,
        win_probability=win_probability,
        expansion_signal_score=expansion_score,
        close_date=close_date and date.fromisoformat(close_date),
        created_at=parse_utc(created_at),
    )
    for deal_id, account_id, stage, tier, arr_value, win_probability, expansion_score, close_date, created_at in [
        (
            1,
            1,
            "Closed Lost",
            "Starter",
            "10000",
            "0",
            "50",
            "2026-03-31",
            "2026-03-01T23:59:59",
        ),
        (2, 2, "Closed Won", "Growth", "25000", "1", "90", "2026-03-25", "2026-01-24"),
        (3, 2, "Closed Won", "Growth", "33000", "1", "100", "2026-03-24", "2026-02-22"),
        (
            4,
            3,
            "Closed Lost",
            "Growth",
            "24999.99",
            "0",
            "95",
            "2026-05-01",
            "2026-03-31",
        ),
        (5, 3, "Proposal", "Growth", "40000", "0.5", "10", None, "2026-06-29T18:00"),
        (6, 3, "Qualification", "Starter", "8000", "0.25", "10", None, "2026-06-21"),
        (
            7,
            4,
            "Closed Won",
            "Scale",
            "75000",
            "1",
            "80",
            "2026-06-30",
            "2026-06-30T08:00",
        ),
        (8, 4, "Closed Won", "Starter", "39000", "1", "99", "2025-12-31", "2025-12-31"),
        (
            9,
            4,
            "Closed Won",
            "Enterprise",
            "150000",
            "1",
            "99",
            "2026-02-10",
            "2026-02-10",
        ),
        (
            10,
            4,
            "Closed Won",
            "Starter",
            "9000.50",
            "1",
            "80.01",
            "2026-04-15",
            "2026-04-15",
        ),
        (
            11,
            5,
            "Negotiation",
            "Enterprise",
            "200000",
            "0.75",
            "40",
            None,
            "2026-06-01",
        ),
        (12, 3, "Closed Lost", "Scale", "149999.99", "0", "20", None, "2026-06-26"),
    ]
]
