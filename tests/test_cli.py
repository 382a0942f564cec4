import json
from pathlib import Path

import pytest

from dealflow.cli import main
from dealflow.session import temporary_settings
from dealflow.sources.database import URL_SETTING, create_embedded_database
from dealflow.sources.tables import read_warehouse
from dealflow.streaming.live_views import LiveFunnel
from dealflow.streaming.monitors import scoring_deadline_table
from tests.support import (
    account,
    parse_utc,
    make_event,
    response,
    rows_of,
    update,
    write_test_tables,
)

pytestmark = pytest.mark.usefixtures("spark")

ACCOUNT_CSV = """row_id,lead_id,company_name,industry,employee_count,icp_score,bdr_ai_snippet,created_at
1,70,"Alder, Inc.",Freight,120,80,,2025-01-01T00:00:00Z
2,80,"ALDER, Inc.",Freight,120,80,,2025-02-01T00:00:00Z
"""
DEAL_CSV = """\
row_id,deal_id,account_id,deal_stage,contract_tier,arr_value,win_probability,\
expansion_signal_score,close_date,created_at
1,5,80,Closed Won,Growth,30000,1,90,2025-03-31,2025-02-01T00:00:00Z
2,6,80,Closed Won,Gold,30000,1,90,2025-03-31,2025-02-01T00:00:00Z
"""


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("expansion_queue ") for line in lines) and all(
        line.endswith(".") for line in lines
    )


def test_query_and_slice(spark, boundary_folder, target, capsys):
    assert main(["query", "expansion_queue", boundary_folder]) == 0
    assert "Dogwood" in capsys.readouterr().out
    options = [
        "--by",
        "industry",
        "--measures",
        "deal_count",
        "--filter",
        "employee_count",
        "> 200",
    ]
    assert main(["slice", boundary_folder, *options, "--output", target]) == 0
    assert rows_of(spark.read.parquet(target)) == [("DevTools", 4), ("EdTech", 1)]


def test_warehouse_lifecycle(spark, tmp_path, target):
    export_paths = [str(tmp_path / name) for name in ("accounts.csv", "deals.csv")]
    for path, text in zip(export_paths, (ACCOUNT_CSV, DEAL_CSV), strict=True):
        Path(path).write_text(text)
    deletions = [{"lead_id": 1, "requested_at": parse_utc("2026-07-03")}]
    feed_folder = write_test_tables(
        tmp_path / "feeds",
        deal_updates=[update(1, 9, day=3)],
        account_deletions=deletions,
    )

    assert main(["reload", *export_paths, target, "--strict"]) == 1
    for command, expected_rows in [
        (["reload", "--splittable", *export_paths], [(1, 2)]),
        (["merge-updates", feed_folder], [(1, 2), (9, 1)]),
        (["merge-accounts"], [(1, 1), (9, 1)]),
        (["delete-accounts", feed_folder], []),
    ]:
        assert main([*command, target]) == 0
        assert (
            rows_of(read_warehouse(spark, target)[1], "deal_id", "account_id")
            == expected_rows
        )


def test_validate_reports_every_difference_and_fails(
    boundary_folder, tmp_path, target, capsys
):
    expected_path = tmp_path / "expected.json"
    main(["fingerprint", boundary_folder])
    fingerprints = json.loads(capsys.readouterr().out)

    for overrides, exit_code in [
        ({"accounts": 6}, 0),
        ({"accounts": 7, "top_company": "Elm"}, 1),
    ]:
        expected_path.write_text(json.dumps(fingerprints | overrides))
        assert (
            main(["validate", boundary_folder, target, str(expected_path)]) == exit_code
        )
        report = capsys.readouterr().out
        assert (len(report.splitlines()), report.count("DIFFERS")) == (
            12,
            2 * exit_code,
        )


@pytest.mark.parametrize(
    ("command", "table"), [("export-reports", "csv"), ("refresh-dashboard", "pricing")]
)
def test_publish_commands_write_versioned_output(
    boundary_folder, target, command, table
):
    assert main([command, boundary_folder, target, "--as-of", "2026-08-01"]) == 0
    assert Path(target, "version=1", table).is_dir()


def test_database_round_trip(spark, boundary, boundary_folder, target):
    with pytest.raises(SystemExit, match=URL_SETTING):
        main(["to-database", boundary_folder])
    with temporary_settings(spark, {URL_SETTING: create_embedded_database(spark).url}):
        assert main(["to-database", boundary_folder]) == 0
        assert (
            main(["to-database", boundary_folder, "--replace"])
            == main(["from-database", target])
            == 0
        )
    assert list(map(rows_of, read_warehouse(spark, target))) == list(
        map(rows_of, boundary)
    )


def test_enrich_and_stream(spark, tmp_path, target):
    folder = write_test_tables(
        tmp_path / "tables",
        accounts=[account(1)],
        lead_events=[make_event(1)],
        score_responses=[response(1, 1, 87)],
        deal_updates=[update(1, 1, day=3)],
    )
    assert (
        main(
            ["enrich", folder, target, "--scorer", "saved", "--run-time", "2026-10-09"]
        )
        == 0
    )
    staging_log = spark.read.parquet(f"{target}/staging_log.parquet")
    assert rows_of(staging_log, "logged_at", "lead_routing") == [
        (parse_utc("2026-10-09"), "BDR_PRIORITY")
    ]

    assert (
        main(
            [
                "stream",
                "funnel",
                f"{folder}/deal_updates.*",
                folder,
                f"{target}/a",
                f"{target}/a-cursor",
            ]
        )
        == 0
    )
    assert rows_of(LiveFunnel(spark, f"{target}/a").read(), "deal_count") == [(1,)]
    feed_paths = [f"{folder}/lead_events.*", f"{folder}/score_responses.*"]
    assert (
        main(
            [
                "stream",
                "scoring-deadline",
                *feed_paths,
                f"{target}/b",
                f"{target}/b-cursor",
            ]
        )
        == 0
    )
    assert rows_of(scoring_deadline_table(spark, f"{target}/b").read(), "status") == [
        ("on_time",)
    ]


def test_loads_leads_into_warehouse_from_payloads_and_feeds(spark, tmp_path, target):
    # Synthetic payload for this test.
    payloads = [{"payload_id": 1, "body": '{"id": 1}'}]
    folder = write_test_tables(
        tmp_path / "tables", lead_events=[make_event(1)], lead_payloads=payloads
    )
    warehouse = write_test_tables(tmp_path / "warehouse", accounts=[account(1)])
    for command in ("enrich-payloads", "catch-up"):
        assert (
            main(
                [
                    command,
                    folder,
                    warehouse,
                    f"{target}/{command}",
                    "--scorer",
                    "checksum",
                ]
            )
            == 0
        )
    assert rows_of(read_warehouse(spark, warehouse)[0], "lead_id") == [(1,), (2,), (3,)]
