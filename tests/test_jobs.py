"""Test batch jobs for idempotency, rejected input handling and crash recovery."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dealflow.leads.scoring import ModelScorer, checksum_model
from dealflow.measures.dashboard import stage_funnel
from dealflow.plans.catch_up import Feeds, refresh_dashboard_from_feeds, rejected_deals
from dealflow.plans.lead_flow import LeadFlow, enrich_lead_payloads, enrich_leads
from dealflow.plans.maintenance import cascade_delete, merge_deal_updates
from dealflow.plans.publish import export_report_tables, refresh_dashboard
from dealflow.plans.reload import (
    ReloadRejectedError,
    reload_from_files,
    reload_warehouse,
)
from dealflow.quality.checks import read_exports
from dealflow.quality.quarantine import quarantine_rows
from dealflow.reports.win_rates import win_loss_summary, win_rate_matrix
from dealflow.sources.exports import write_files
from dealflow.sources.tables import (
    read_table,
    read_tables,
    read_warehouse,
    replace_warehouse,
)
from tests.support import (
    SimulatedCrash,
    account,
    assert_same_rows,
    parse_utc,
    make_deal,
    make_event,
    make_nondeterministic_scorer,
    rows_of,
    count_rows_read,
    sample_folder,
    stop_before,
    table,
    update,
)

STUB_SCORER = ModelScorer(checksum_model)


@pytest.fixture
def exports(spark):
    """Return account and deal exports, each with an invalid row at ``row_id`` 3."""
    created_at = {"created_at": "2025-01-01T00:00:00Z"}
    accounts = [
        {
            "row_id": row_id,
            "lead_id": lead_id,
            "company_name": name,
            "employee_count": employees,
        }
        | {"industry": "", "icp_score": "74.995", **created_at}
        for row_id, lead_id, name, employees in [
            (2, 10, "Birch", "5"),
            (1, 20, "Alder", " 7"),
            (3, 30, "Cedar", "0"),
        ]
    ]
    deals = [
        {
            "row_id": row_id,
            "deal_id": 100 - row_id,
            "account_id": account_id,
            "arr_value": arr_value,
        }
        | {
            "deal_stage": "Proposal",
            "contract_tier": "Scale",
            "win_probability": "1",
            "expansion_signal_score": "0",
        }
        | created_at
        for row_id, account_id, arr_value in [
            (1, 10, "1.005"),
            (3, 30, "-1"),
            (4, 20, "2"),
        ]
    ]
    return [
        table(spark, "account_imports", accounts),
        table(spark, "deal_imports", deals),
    ]


def test_reload_reassigns_ids_and_preserves_raw_rejected_rows(exports, target):
    result = reload_warehouse(*exports, target)
    assert rows_of(result.accounts, "lead_id", "company_name", "icp_score") == [
        (1, "Alder", 75),
        (2, "Birch", 75),
    ]
    assert rows_of(result.deals, "deal_id", "account_id") == [(1, 2), (2, 1)]
    assert rows_of(result.rejected_accounts, "icp_score", "reasons") == [
        ("74.995", "employee_count:range")
    ]
    assert rows_of(result.rejected_deals, "account_id", "reasons") == [
        (30, "account_id:orphan,arr_value:range")
    ]


def test_reload_quarantines_rows_with_null_row_id(exports, target):
    deals_with_null_row_id = exports[1].withColumn(
        "row_id", F.nullif("row_id", F.lit(1))
    )
    result = reload_warehouse(exports[0], deals_with_null_row_id, target)
    assert (99, "row_id:required") in rows_of(
        result.rejected_deals, "deal_id", "reasons"
    )


@pytest.mark.parametrize(
    ("file_format", "broken"),
    [
        # Synthetic lines, deliberately malformed for this test.
        (
            "json",
            [
                '{"row_id": 7, "lead_id": 70, "company_na',
                '{"row_id": 8, "lead_id": "A-17"}',
            ],
        ),
        (
            "csv",
            [
                "7,70,Elm,,5,80,,2025-01-01T00:00:00Z,two,more",
                "8,A-17,Fir,x,5,80,,2025-01-01T00:00:00Z",
                "9,90",
            ],
        ),
    ],
)
def test_reload_quarantines_malformed_lines_with_raw_text(
    spark, exports, tmp_path, target, file_format, broken
):
    paths = [str(tmp_path / name) for name in ("accounts", "deals")]
    for export_df, path in zip(exports, paths, strict=True):
        write_files(export_df.where("row_id != 3"), path, file_format)
    header = [",".join(exports[0].columns)] if file_format == "csv" else []
    Path(paths[0], f"more.{file_format}").write_text("\n".join(header + broken))

    result = reload_from_files(spark, *paths, file_format, target)
    assert (result.accounts.count(), result.deals.count()) == (2, 2)
    rejected_rows = rows_of(result.rejected_accounts, "broken_line", "reasons")
    assert [(line.strip(), reasons) for line, reasons in rejected_rows] == [
        (line, "line:malformed") for line in broken
    ]


def test_rejected_and_crashed_reloads_preserve_existing_tables(spark, exports, target):
    valid_exports = [export_df.where("row_id != 3") for export_df in exports]
    reload_warehouse(*valid_exports, target, strict=True)
    original_rows = list(map(rows_of, read_warehouse(spark, target)))

    with pytest.raises(ReloadRejectedError) as exc_info:
        reload_warehouse(
            valid_exports[0].where("row_id = 1"), valid_exports[1], target, strict=True
        )
    assert exc_info.value.bad_rows == {"accounts": 0, "deals": 1}
    with stop_before("target/version=2"), pytest.raises(SimulatedCrash):
        reload_warehouse(valid_exports[0].where("row_id = 1"), valid_exports[1], target)
    assert list(map(rows_of, read_warehouse(spark, target))) == original_rows

    reload_warehouse(*exports, target)
    assert list(map(rows_of, read_warehouse(spark, target))) == original_rows


def test_quarantine_writes_every_row_once(spark, awkward_folder, target):
    exports = read_exports(spark, awkward_folder)
    quarantine_rows(*exports, target)
    for name, export_df in zip(("accounts", "deals"), exports, strict=True):
        valid_df = spark.read.parquet(f"{target}/version=1/valid_{name}.parquet")
        rejected_df = spark.read.parquet(f"{target}/version=1/rejected_{name}.parquet")
        assert dict(valid_df.dtypes)["created_at"] == "timestamp"
        assert_same_rows(
            rejected_df.drop("reasons"), export_df.join(valid_df, "row_id", "left_anti")
        )


def test_in_place_maintenance_jobs_are_idempotent(spark, awkward_folder, target):
    deletions, updates = read_tables(
        spark, awkward_folder, "account_deletions", "deal_updates"
    )
    first_result = cascade_delete(
        *read_warehouse(spark, awkward_folder), deletions, target
    )
    second_result = cascade_delete(*read_warehouse(spark, target), deletions, target)
    assert list(map(rows_of, second_result)) == list(map(rows_of, first_result))

    merged_df = merge_deal_updates(read_table(spark, target, "deals"), updates, target)
    assert_same_rows(
        merge_deal_updates(read_table(spark, target, "deals"), updates, target),
        merged_df,
    )


def test_report_export_supersedes_previous_version(
    spark, boundary_folder, awkward_folder, target
):
    export_report_tables(spark, awkward_folder, target)
    with stop_before("version=2"), pytest.raises(SimulatedCrash):
        export_report_tables(spark, boundary_folder, target)
    assert [path.name for path in Path(target).glob("[!_]*")] == ["version=1"]
    exported_reports = export_report_tables(spark, boundary_folder, target)

    (queue_file,) = Path(target, "version=2/csv/expansion_queue").glob("*.csv")
    rows = list(csv.DictReader(queue_file.read_text(encoding="utf-8").splitlines()))
    assert [(row["row_position"], row["deal_id"]) for row in rows] == [
        ("1", "2"),
        ("2", "3"),
        ("3", "10"),
    ]
    assert Path(target, "version=1/csv/expansion_queue").is_dir()
    for (_, report_name), report_df in exported_reports.items():
        assert_same_rows(report_df, exported_reports["parquet", report_name])


def test_dashboard_refresh_publishes_all_tables(
    spark, boundary, boundary_folder, target
):
    assert (
        refresh_dashboard(spark, boundary_folder, target).first().avg_days_open == 11.75
    )
    refresh_dashboard(spark, boundary_folder, target, as_of=date(2026, 7, 2))
    assert (
        spark.read.parquet(f"{target}/version=2/overview/cards").first().avg_days_open
        == 12.75
    )
    for name, expected_df in [
        ("overview/stage_funnel", stage_funnel(boundary[1])),
        ("pricing/win_rate_matrix", win_rate_matrix(boundary[1])),
        ("pricing/won_lost_by_tier", win_loss_summary(boundary[1], "contract_tier")),
    ]:
        assert_same_rows(spark.read.parquet(f"{target}/version=2/{name}"), expected_df)
    assert {path.name for path in Path(target, "version=2").glob("*/*/")} == {
        *("cards", "stage_funnel", "cycle_by_company_size"),
        *("gauge", "upsell_queue"),
        *("win_rate_matrix", "won_lost_by_tier", "conversion_card"),
    }


@pytest.mark.usefixtures("as_if_large")
def test_dashboard_refresh_scans_tables_at_most_four_times(spark, tmp_path, target):
    folder = sample_folder("sf0.001")
    total_rows = sum(df.count() for df in read_warehouse(spark, folder))
    assert (
        count_rows_read(
            spark, tmp_path, lambda: refresh_dashboard(spark, folder, target)
        )
        <= 4 * total_rows + 500
    )


@pytest.mark.parametrize(
    ("early", "late"),
    [("rejected_leads", "accepted_leads"), ("staging_log", "contact_updates")],
)
def test_lead_flow_recovers_from_crash_before_each_write(spark, target, early, late):
    leads = [
        *(make_event(n, n, company=f"No. {n}") for n in range(1, 6)),
        make_event(6, numemployees="0"),
    ]
    contacts = table(
        spark,
        "crm_contacts",
        [{"contact_id": contact_id} for contact_id in range(1, 6)],
    )
    inputs = (
        table(spark, "lead_events", leads),
        table(spark, "accounts", [account(100)]),
        contacts,
    )

    def fail_on_rescore(_leads):
        pytest.fail("scored again")

    for step in ("journal", early):
        with stop_before(step), pytest.raises(SimulatedCrash):
            enrich_leads(
                *inputs, target, make_nondeterministic_scorer(), parse_utc("2026-10-01")
            )
    for step in ("accounts.added", late, "crm_contacts"):
        with stop_before(step), pytest.raises(SimulatedCrash):
            enrich_leads(*inputs, target, fail_on_rescore, parse_utc("2026-10-02"))
    outcomes = rows_of(
        enrich_leads(*inputs, target, fail_on_rescore, parse_utc("2026-10-03"))
    )
    assert (
        rows_of(enrich_leads(*inputs, target, fail_on_rescore, parse_utc("2026-10-04")))
        == outcomes
    )

    flow = LeadFlow(spark, target)
    accepted_df = flow.accepted.read()
    assert rows_of(flow.rejected.read(), "event_id", "status") == [(6, "bad_employees")]
    assert rows_of(accepted_df, "event_id", "lead_id", "run_time") == [
        (n, 100 + n, parse_utc("2026-10-01")) for n in range(1, 6)
    ]
    assert rows_of(flow.accounts.read(), "lead_id", "icp_score")[1:] == rows_of(
        accepted_df, "lead_id", "icp_score"
    )
    scores = rows_of(accepted_df, "contact_id", "icp_score")
    assert rows_of(flow.log.read(), "contact_id", "icp_score") == scores
    assert rows_of(flow.contacts.read(), "contact_id", "icp_score") == [
        (key, f"{score:.0f}") for key, score in scores
    ]


def test_incremental_run_ingests_new_accounts_and_contacts(spark, target):
    def run_enrichment(events, lead_ids, contact_ids):
        contacts = table(
            spark,
            "crm_contacts",
            [{"contact_id": contact_id} for contact_id in contact_ids],
        )
        inputs = (
            table(spark, "lead_events", events),
            table(spark, "accounts", map(account, lead_ids)),
            contacts,
        )
        return rows_of(
            enrich_leads(*inputs, target, STUB_SCORER, parse_utc("2026-10-01")),
            "event_id",
            "lead_id",
        )

    assert run_enrichment([make_event(1, 3)], [10], [1]) == [(1, 11)]
    assert run_enrichment([make_event(2, 2)], [4, 10, 11, 12, 50], [1, 2, 3]) == [
        (1, 11),
        (2, 51),
    ]
    assert rows_of(read_table(spark, target, "accounts"), "lead_id") == list(
        zip([4, 10, 11, 12, 50, 51])
    )
    contacts = LeadFlow(spark, target).contacts.read()
    assert rows_of(contacts, "contact_id", "updated") == [
        (1, False),
        (2, True),
        (3, True),
    ]


def test_two_flows_add_accounts_exactly_once_across_warehouse_versions(
    spark, exports, tmp_path, target
):
    reload_warehouse(*exports, target)
    polled_inputs = (
        table(spark, "lead_events", [make_event(1, company="Polled")]),
        None,
        table(spark, "crm_contacts", []),
    )
    with stop_before("accepted_leads"), pytest.raises(SimulatedCrash):
        enrich_leads(
            *polled_inputs,
            str(tmp_path / "polled"),
            STUB_SCORER,
            parse_utc("2026-10-01"),
            warehouse=target,
        )
    replace_warehouse(*read_warehouse(spark, target), target)
    enrich_leads(
        *polled_inputs,
        str(tmp_path / "polled"),
        STUB_SCORER,
        parse_utc("2026-10-01"),
        warehouse=target,
    )

    # Synthetic payloads for this test; two are deliberately invalid.
    bodies = [
        '{"id": 5, "properties": {"company": "Pushed"}}',
        '{"id": 5',
        '{"id":5,"properties":{"numemployees":0}}',
    ]
    payloads = table(
        spark,
        "lead_payloads",
        [{"payload_id": n, "body": body} for n, body in enumerate(bodies, 1)],
    )
    for _ in range(2):
        outcomes = enrich_lead_payloads(
            payloads,
            target,
            str(tmp_path / "pushed"),
            STUB_SCORER,
            parse_utc("2026-10-02"),
        )
        assert rows_of(outcomes, "payload_id", "lead_id", "updates_crm") == [
            (1, 4, True),
            (2, None, False),
            (3, None, False),
        ]
    rejected_df = spark.read.parquet(str(tmp_path / "pushed/rejected_payloads.parquet"))
    assert rows_of(rejected_df, "status", "body") == [
        ("bad_employees", bodies[2]),
        ("malformed", bodies[1]),
    ]
    account_rows = rows_of(read_warehouse(spark, target)[0], "lead_id", "company_name")
    assert account_rows == [(1, "Alder"), (2, "Birch"), (3, "Polled"), (4, "Pushed")]


def test_feed_replay_is_idempotent_and_does_not_restore_deleted_rows(
    spark, tmp_path, target
):
    warehouse = str(tmp_path / "warehouse")
    deals = table(spark, "deals", [make_deal(1, 1), make_deal(2, 2), make_deal(3, 99)])
    replace_warehouse(
        table(spark, "accounts", [account(1), account(2)]), deals, warehouse
    )
    feeds = Feeds(
        events=table(spark, "lead_events", [make_event(1), make_event(2)]),
        contacts=table(spark, "crm_contacts", [{"contact_id": 1}]),
        deal_updates=table(
            spark,
            "deal_updates",
            [update(n, n, day=3, account_id=n - 2) for n in (4, 5, 6, 7)],
        ),
        deletions=table(
            spark,
            "account_deletions",
            [{"lead_id": lead_id} for lead_id in (2, 4, None)],
        ),
    )
    for version in (1, 2):
        refresh_dashboard_from_feeds(
            warehouse, feeds, target, STUB_SCORER, parse_utc("2026-10-01")
        )
        accounts, deals = read_warehouse(spark, warehouse)
        assert (rows_of(accounts, "lead_id"), rows_of(deals, "deal_id")) == (
            [(1,), (3,)],
            [(1,), (5,)],
        )
        assert rows_of(rejected_deals(spark, target).read(), "deal_id") == [(3,), (7,)]
        queue_df = spark.read.parquet(
            f"{target}/reports/version={version}/parquet/expansion_queue"
        )
        assert rows_of(queue_df, "deal_id", "company_name") == [
            (1, "Company 1"),
            (5, "Alder"),
        ]
