"""Command-line interface with one subcommand per job. Exit code 1 means a rejected load or a failed check."""

import argparse
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.catalog import discover_queries
from dealflow.domain import SNAPSHOT_TIME
from dealflow.leads.hosted import SETTINGS_PREFIX, get_configured_scorer
from dealflow.leads.scoring import (
    ModelScorer,
    SavedResponseScorer,
    Scorer,
    checksum_model,
)
from dealflow.measures.slicing import DASHBOARD_MEASURES, slice_measures
from dealflow.plans.catch_up import Feeds, refresh_dashboard_from_feeds
from dealflow.plans.lead_flow import enrich_lead_payloads, enrich_leads
from dealflow.plans.maintenance import (
    cascade_delete,
    merge_deal_updates,
    merge_duplicate_accounts,
)
from dealflow.plans.publish import export_report_tables, refresh_dashboard
from dealflow.plans.reload import ReloadRejectedError, reload_from_files
from dealflow.plans.validate import validate_warehouse
from dealflow.quality.fingerprints import warehouse_fingerprints
from dealflow.session import build_session
from dealflow.sources.database import URL_SETTING, Database, get_configured_database
from dealflow.sources.exports import FILE_FORMATS, write_files
from dealflow.sources.tables import (
    read_table,
    read_tables,
    read_warehouse,
    replace_warehouse,
)
from dealflow.streaming.leads import (
    stream_crm_writeback,
    stream_enrich_leads,
    stream_new_leads,
)
from dealflow.streaming.live_views import stream_expansion_queue, stream_stage_funnel
from dealflow.streaming.monitors import stream_lead_volume, stream_scoring_deadline
from dealflow.streaming.polling import PollingConfig

Handler = Callable[[SparkSession, Namespace], int | None]

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{query.__doc__}")
        return 0
    spark = SparkSession.getActiveSession() or build_session(dict(args.conf))
    return args.handler(spark, args) or 0


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of tables."""
    _deliver(discover_queries()[args.name](spark, args.tables), args)


def _slice(spark: SparkSession, args: Namespace) -> None:
    """Compute measures grouped by any account and deal columns."""
    filters = {
        column: F.expr(f"`{column}` {condition}") for column, condition in args.filter
    }
    _deliver(
        slice_measures(
            *read_warehouse(spark, args.warehouse),
            args.by,
            args.measures,
            filters,
            args.as_of,
        ),
        args,
    )


def _reload(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the warehouse from an account export and a deal export."""
    exports = args.account_export, args.deal_export
    try:
        result = reload_from_files(
            spark, *exports, args.format, args.warehouse, args.strict, args.splittable
        )
    except ReloadRejectedError as error:
        print(error, file=sys.stderr)
        return 1
    print(json.dumps({name: df.count() for name, df in vars(result).items()}))
    return 0


def _fingerprint(spark: SparkSession, args: Namespace) -> None:
    """Print the warehouse's fingerprints as JSON for later validation."""
    fingerprints = warehouse_fingerprints(
        *read_warehouse(spark, args.warehouse), args.as_of
    )
    print(json.dumps(dict(fingerprints.collect()), indent=2))


def _validate(spark: SparkSession, args: Namespace) -> int:
    """Load a fresh copy of the warehouse and compare its fingerprints with a JSON file."""
    expected = json.loads(
        Path(args.expected).read_text(encoding="utf-8"), parse_int=str, parse_float=str
    )
    checks = validate_warehouse(
        *read_warehouse(spark, args.warehouse), args.target, expected, args.as_of
    ).collect()
    for check in checks:
        print(
            f"{check.label}: {check.actual}"
            + ("" if check.passed else f"  DIFFERS from {check.expected}")
        )
    return 0 if all(check.passed for check in checks) else 1


def _export_reports(spark: SparkSession, args: Namespace) -> None:
    """Publish the four reports as Parquet and CSV."""
    export_report_tables(spark, args.warehouse, args.target, args.as_of)


def _refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard tables."""
    refresh_dashboard(spark, args.warehouse, args.target, args.as_of).show(
        truncate=False, vertical=True
    )


def _delete_accounts(spark: SparkSession, args: Namespace) -> None:
    """Delete the accounts listed in the account_deletions table, cascading to their deals."""
    deletions = read_table(spark, args.tables, "account_deletions")
    cascade_delete(*read_warehouse(spark, args.warehouse), deletions, args.warehouse)


def _merge_updates(spark: SparkSession, args: Namespace) -> None:
    """Merge the deal_updates table into the warehouse's deals."""
    updates = read_table(spark, args.tables, "deal_updates")
    merge_deal_updates(
        read_table(spark, args.warehouse, "deals"), updates, args.warehouse
    )


def _merge_accounts(spark: SparkSession, args: Namespace) -> None:
    """Merge each company's duplicate accounts into its oldest account."""
    merge_duplicate_accounts(*read_warehouse(spark, args.warehouse), args.warehouse)


def _to_database(spark: SparkSession, args: Namespace) -> None:
    """Load the warehouse into the configured database."""
    database = _require_database(spark)
    tables = read_warehouse(spark, args.warehouse)
    if args.replace:
        database.replace_warehouse(*tables)
    else:
        database.write_warehouse(*tables, append=args.append)


def _from_database(spark: SparkSession, args: Namespace) -> None:
    """Import the configured database's tables as a new version of the warehouse."""
    replace_warehouse(*_require_database(spark).read_warehouse(spark), args.warehouse)


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Score, route, log, insert and write back leads that are not yet in the target."""
    events, contacts = read_tables(spark, args.tables, "lead_events", "crm_contacts")
    accounts = None if args.warehouse else read_table(spark, args.tables, "accounts")
    scorer = _resolve_scorer(spark, args)
    outcomes = enrich_leads(
        events, accounts, contacts, args.target, scorer, args.run_time, args.warehouse
    )
    outcomes.groupBy("status").count().show()


def _enrich_payloads(spark: SparkSession, args: Namespace) -> None:
    """Enrich the raw JSON leads in the lead_payloads table and load them into the warehouse."""
    payloads = read_table(spark, args.tables, "lead_payloads")
    outcomes = enrich_lead_payloads(
        payloads,
        args.warehouse,
        args.target,
        _resolve_scorer(spark, args),
        args.run_time,
    )
    outcomes.groupBy("status").count().show()


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Apply new leads, deal changes and deletions to the warehouse, then publish the reports and dashboard."""
    feeds = Feeds.read(spark, args.tables)
    refresh_dashboard_from_feeds(
        args.warehouse,
        feeds,
        args.target,
        _resolve_scorer(spark, args),
        args.run_time,
        args.as_of,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    load_table = partial(read_table, spark, args.tables)
    load_accounts = partial(load_table, "accounts")
    load_contacts = partial(load_table, "crm_contacts")
    job_factories = {
        "new-leads": lambda: stream_new_leads,
        "lead-volume": lambda: stream_lead_volume,
        "scoring-deadline": lambda: stream_scoring_deadline,
        "enrich": lambda: partial(
            stream_enrich_leads,
            scorer=_resolve_scorer(spark, args),
            accounts=None if args.warehouse else load_accounts,
            contacts=load_contacts,
            warehouse=args.warehouse,
        ),
        "writeback": lambda: partial(
            stream_crm_writeback,
            scorer=_resolve_scorer(spark, args),
            contacts=load_contacts,
        ),
        "funnel": lambda: partial(stream_stage_funnel, deals=load_table("deals")),
        "queue": lambda: partial(
            stream_expansion_queue, accounts=load_accounts, deals=load_table("deals")
        ),
    }
    feeds = [value for name, value in vars(args).items() if name.endswith("_feed")]
    polling = PollingConfig(args.interval, args.max_files, args.format)
    job_factories[args.job]()(
        spark, *feeds, args.target, args.checkpoint, polling=polling
    ).awaitTermination()


def _resolve_scorer(spark: SparkSession, args: Namespace) -> Scorer:
    if args.scorer == "checksum":
        return ModelScorer(checksum_model)
    if args.scorer == "saved":
        return lambda leads: SavedResponseScorer(
            read_table(spark, args.tables, "score_responses"), per_batch=True
        )(leads)
    return get_configured_scorer(spark) or sys.exit(
        f"the hosted scorer needs the setting {SETTINGS_PREFIX}.url"
    )


def _require_database(spark: SparkSession) -> Database:
    return get_configured_database(spark) or sys.exit(
        f"this command needs the setting {URL_SETTING}"
    )


def _deliver(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_files(df, args.output, args.format)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dealflow", description=__doc__)
    parser.add_argument(
        "--conf",
        type=partial(str.split, sep="=", maxsplit=1),
        action="append",
        default=[],
        help="a Spark KEY=VALUE",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    snapshot, output, scorer, run_time, warehouse = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    run_time.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    warehouse.add_argument(
        "--warehouse",
        help="insert new accounts there, and not into a copy in the target",
    )
    snapshot.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=SNAPSHOT_TIME,
        help="default: %(default)s",
    )
    output.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    output.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    scorer.add_argument(
        "--scorer", choices=("hosted", "saved", "checksum"), required=True
    )

    def add_command(
        name: str, handler: Handler, path_args: str, *parents: argparse.ArgumentParser
    ):
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(handler=handler)
        for path_arg in path_args.split():
            subparser.add_argument(path_arg)
        return subparser

    commands.add_parser("list", help="List the named queries.")
    query_parser = add_command("query", _query, "", output)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("tables")
    slice_parser = add_command("slice", _slice, "warehouse", snapshot, output)
    slice_parser.add_argument("--by", nargs="+", default=[])
    slice_parser.add_argument("--measures", nargs="+", default=DASHBOARD_MEASURES)
    slice_parser.add_argument(
        "--filter",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "CONDITION"),
    )
    reload_parser = add_command(
        "reload", _reload, "account_export deal_export warehouse"
    )
    reload_parser.add_argument("--format", choices=FILE_FORMATS, default="csv")
    reload_parser.add_argument(
        "--strict", action="store_true", help="refuse the whole load if any row is bad"
    )
    reload_parser.add_argument(
        "--splittable",
        action="store_true",
        help="no CSV value spans lines, so files may be split",
    )
    add_command("fingerprint", _fingerprint, "warehouse", snapshot)
    add_command("validate", _validate, "warehouse target expected", snapshot)
    add_command("export-reports", _export_reports, "warehouse target", snapshot)
    add_command("refresh-dashboard", _refresh_dashboard, "warehouse target", snapshot)
    add_command("delete-accounts", _delete_accounts, "tables warehouse")
    add_command("merge-updates", _merge_updates, "tables warehouse")
    add_command("merge-accounts", _merge_accounts, "warehouse")
    write_mode_group = add_command(
        "to-database", _to_database, "warehouse"
    ).add_mutually_exclusive_group()
    write_mode_group.add_argument(
        "--append", action="store_true", help="add to the rows of existing tables"
    )
    write_mode_group.add_argument(
        "--replace", action="store_true", help="swap out the rows of existing tables"
    )
    add_command("from-database", _from_database, "warehouse")
    add_command("enrich", _enrich, "tables target", scorer, run_time, warehouse)
    add_command(
        "enrich-payloads", _enrich_payloads, "tables warehouse target", scorer, run_time
    )
    add_command(
        "catch-up", _catch_up, "tables warehouse target", scorer, run_time, snapshot
    )
    _add_streaming_jobs(
        commands.add_parser("stream", help="Run a streaming job."), scorer, warehouse
    )
    return parser


def _add_streaming_jobs(
    parser: argparse.ArgumentParser,
    scorer: argparse.ArgumentParser,
    warehouse: argparse.ArgumentParser,
) -> None:
    parser.set_defaults(handler=_stream, tables=None)
    jobs = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_job(
        name: str, summary: str, input_args: str, *parents: argparse.ArgumentParser
    ) -> None:
        subparser = jobs.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        for path_arg in (*input_args.split(), "target", "checkpoint"):
            subparser.add_argument(path_arg)
        subparser.add_argument(
            "--interval",
            help='time between polls, such as "2 hours"; without it, catch up and stop',
        )
        subparser.add_argument(
            "--max-files",
            type=int,
            default=PollingConfig.max_files,
            help="the most files per batch",
        )
        subparser.add_argument(
            "--format", choices=("json", "parquet"), default=PollingConfig.file_format
        )

    add_job("new-leads", "Ingest polled contacts into a flat table.", "lead_feed")
    add_job("lead-volume", "Count leads and polling delays.", "lead_feed")
    add_job(
        "scoring-deadline",
        "Track which leads were scored in time.",
        "lead_feed answer_feed",
    )
    add_job("enrich", "Run the whole lead flow.", "lead_feed tables", scorer, warehouse)
    add_job("writeback", "Keep the CRM contacts current.", "lead_feed tables", scorer)
    add_job("funnel", "Keep the stage funnel current.", "update_feed tables")
    add_job("queue", "Keep the upsell queue current.", "update_feed tables")
