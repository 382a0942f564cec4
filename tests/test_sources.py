from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealflow.session import temporary_settings
from dealflow.sources import database, scratch
from dealflow.sources.accounts import AccountStore
from dealflow.sources.exports import (
    FILE_FORMATS,
    read_files,
    scan_deals,
    cast_export,
    write_files,
)
from dealflow.sources.incremental import BatchTable, UpsertTable
from dealflow.sources.payloads import parse_lead_payloads, read_lead_payloads
from dealflow.sources.schemas import DEALS, SCHEMAS
from dealflow.sources.tables import (
    publish_tables,
    read_table,
    read_warehouse,
    replace_warehouse,
)
from tests.support import (
    account,
    assert_same_rows,
    parse_utc,
    make_deal,
    rows_of,
    table,
)


@pytest.mark.parametrize("file_format", ["csv", "json"])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(st.none() | st.text(' ,"\\\r\n\t#Né🙂', max_size=5), min_size=100)
)
@example(
    texts=[
        None,
        "",
        " ",
        '""',
        "\\N",
        "null",
        "#",
        "\r",
        "a\r\nb",
        '"a",',
        "\\",
        '"\0"',
    ]
)
def test_arbitrary_strings_round_trip_through_files(
    spark, tmp_path_factory, file_format, texts
):
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)],
        "first string, n int, last string",
    )
    path = str(tmp_path_factory.mktemp("texts") / "rows")
    write_files(df, path, file_format)
    assert_same_rows(read_files(spark, path, file_format, df.schema), df)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_scan_returns_same_rows_for_all_file_formats(
    spark, awkward_folder, target, file_format
):
    export_df = read_table(spark, awkward_folder, "deal_imports")
    write_files(export_df, target, file_format)
    assert_same_rows(
        scan_deals(spark, target, file_format), cast_export(export_df, DEALS)
    )


def test_csv_with_swapped_columns_is_rejected(spark, tmp_path):
    (tmp_path / "export.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_files(
            spark, str(tmp_path), "csv", StructType.fromDDL("a int, b int")
        ).collect()


def test_splittable_csv_is_read_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "a\n" + "".join(f"{value}\n" for value in range(1000))
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_files(
            spark, str(tmp_path), "csv", StructType.fromDDL("a int"), splittable=True
        )
        values, partition_ids = zip(
            *rows_of(df.select("a", F.spark_partition_id())), strict=True
        )
    assert values == tuple(range(1000)) and len(set(partition_ids)) == 4


def test_payloads_are_read_from_json_lines(spark, tmp_path):
    # Synthetic contact payloads, some intentionally invalid.
    lines = [
        '{"id": "7", "properties": {"company": "O\'Neil", "numemployees": 1.50, "industry": {"a": [1]}}, '
        '"occurredAt": "2026-07-09T10:42:11+02:00"}',
        '{"id": 8.0, "properties": {"company": "\\"email\\": 1.50}", "numemployees": 2e3, "industry": true}}',
        '{"id": 9, "properties": {"numemployees": 01}}',
    ]
    (tmp_path / "pushed.jsonl").write_text("\n".join(lines))
    columns = (
        "status",
        "contact_id",
        "company",
        "numemployees",
        "industry",
        "occurred_at",
    )
    assert rows_of(read_lead_payloads(spark, str(tmp_path)), *columns) == [
        ("malformed", None, None, None, None, None),
        ("no_id", None, '"email": 1.50}', "2e3", "true", None),
        ("ok", 7, "O'Neil", "1.50", '{"a":[1]}', parse_utc("2026-07-09T08:42:11")),
    ]


def test_payload_fields_preserve_original_literals(spark):
    # Synthetic contact payloads.
    long_number = "1234567890" * 4 + "123"
    company_by_payload = {
        '{"id":2,"properties":{"company":{"id":1.5}}}': '{"id":1.5}',
        '{"id":2,"properties":{"company":[1E400, ":", "1:", {"1:": -0}]}}': '[1E400,":","1:",{"1:":-0}]',
        '{"id":2,"extra":{"a":1,"a":2},"properties":{"company":"A"}}': "A",
        '{"id":1,"id":2,"properties":{"company":"A","company":"B:"}}': "B:",
        '{"id":2,"properties":{"company":' + long_number + "}}": long_number,
        '{"\\u0069d":2,"properties":{"\\u0063ompany":1.50}}': "1.50",
        '{"id":2,"properties":"{\\"company\\":\\"A\\"}"}': None,
        '{"id":2,"properties":[{"company":"A"}]}': None,
        '{"id":2,"properties":{"company":"' + '\\"' * 20_000 + '"}}': '"' * 20_000,
    }
    parsed_df = parse_lead_payloads(
        spark.createDataFrame(enumerate(company_by_payload), "number int, body string")
    )
    expected = [
        (i, "ok", 2, company) for i, company in enumerate(company_by_payload.values())
    ]
    assert rows_of(parsed_df, "number", "status", "contact_id", "company") == expected


def test_inserted_accounts_are_periodically_compacted_into_new_version(spark, target):
    store = AccountStore(spark, target, compact_every=2)
    store.take_in(table(spark, "accounts", [account(7)]))
    lead_df = table(spark, "accounts", [account(0)]).withColumnRenamed(
        "lead_id", "event_id"
    )
    for idempotency_key, known_id, lead_id in [
        ("a", None, 8),
        ("b", 20, 21),
        ("c", 3, 22),
        ("a", None, 8),
    ]:
        assert rows_of(store.insert(lead_df, idempotency_key, known_id), "lead_id") == [
            (lead_id,)
        ]
    assert rows_of(store.read(), "lead_id") == [(7,), (8,), (21,), (22,)]
    assert spark.read.parquet(f"{target}/version=2/accounts.parquet").count() == 3


def test_workspace_deletes_only_its_own_tables(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    with scratch.Workspace() as workspace:
        first_df = workspace.store(spark.range(1))
        second_df = workspace.store(spark.range(1))
        result_df = scratch.materialize(second_df)
        workspace.release(first_df)
        assert (exists_on_disk(first_df), exists_on_disk(second_df)) == (False, True)
        with pytest.raises(KeyError):
            workspace.release(result_df)
    assert (exists_on_disk(second_df), exists_on_disk(result_df)) == (False, True)


def test_failed_warehouse_replace_preserves_existing_tables(spark, boundary, target):
    accounts_df, deals_df = boundary
    replace_warehouse(accounts_df, deals_df, target)
    with pytest.raises(Exception, match="disk gone"):
        replace_warehouse(
            accounts_df.limit(1),
            deals_df.where(F.raise_error("disk gone").isNull()),
            target,
        )
    for stored_df, original_df in zip(
        read_warehouse(spark, target), boundary, strict=True
    ):
        assert_same_rows(stored_df, original_df)


def test_stored_tables_include_column_comments(spark, boundary, target):
    replace_warehouse(*boundary, target)
    assert (
        spark.read.parquet(f"{target}/version=1/deals.parquet").schema
        == SCHEMAS["deals"]
    )


def test_missing_column_raises_instead_of_filling_nulls(boundary, target):
    with pytest.raises(AnalysisException, match="close_date"):
        replace_warehouse(boundary[0], boundary[1].drop("close_date"), target)


def test_publishing_one_table_preserves_the_other(spark, boundary, target):
    _, deals_df = replace_warehouse(*boundary, target)
    publish_tables(spark, target, {"deals": deals_df.limit(2)})
    assert [df.count() for df in read_warehouse(spark, target)] == [6, 2]


def test_batch_write_is_idempotent(spark, target):
    batch_table = BatchTable(spark, target, "id bigint")
    assert batch_table.read().isEmpty()
    batch_table.write_once(1, lambda: spark.range(2))
    batch_table.write_once(1, lambda: pytest.fail("computed again"))
    assert batch_table.append(spark.range(5, 6)) == 2
    assert rows_of(batch_table.read()) == [(0,), (1,), (5,)]


def test_upsert_reads_are_consistent_across_compaction(spark, target):
    schema = "key string, value int"
    upsert_table = UpsertTable(spark, target, schema, ["key"], compact_every=2)
    expected = {"a": 0, "b": 0, None: 0}
    upsert_table.seed(lambda: spark.createDataFrame(expected.items(), schema))
    for updates in ({"a": 1, "c": 1}, {"a": 2, None: 2}, {"c": None, None: 3}):
        upsert_table.upsert(spark.createDataFrame(updates.items(), schema))
        expected |= updates
        assert_same_rows(
            upsert_table.read(), spark.createDataFrame(expected.items(), schema)
        )
    assert upsert_table.snapshots.batches() == [0, 2]
    keys_df = spark.createDataFrame([("a",), ("a",), ("c",), ("z",)], "key string")
    assert rows_of(upsert_table.read_for(keys_df)) == [("a", 2), ("c", None)]


def test_scratch_space_requires_shared_folder_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.test.sharedFolder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Path(urlparse(scratch.create_temp_folder(spark)).path).is_dir()

    monkeypatch.setattr(scratch, "runs_in_one_process", lambda _spark: False)
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.create_temp_folder(spark)

    spark.conf.set("spark.test.sharedFolder", str(tmp_path))
    assert Path(scratch.create_temp_folder(spark)).parent == tmp_path


def test_database_is_read_in_parallel_and_never_overwritten(spark, boundary):
    accounts_df, deals_df = boundary
    db = database.create_embedded_database(spark)
    db.write_warehouse(accounts_df, deals_df.where("deal_id <= 5"))
    with pytest.raises(AnalysisException, match="already exists"):
        db.write_warehouse(accounts_df, deals_df)
    db.write_warehouse(accounts_df.limit(0), deals_df.where("deal_id > 5"), append=True)

    stored_df = db.read_warehouse(spark)[1]
    assert_same_rows(
        stored_df.where("deal_stage = 'Closed Won'"),
        deals_df.where("deal_stage = 'Closed Won'"),
    )
    assert stored_df.select(F.spark_partition_id()).distinct().count() == db.connections


def test_database_replace_is_repeatable_and_atomic(spark, boundary):
    accounts_df, deals_df = boundary
    db = database.create_embedded_database(spark)
    db.replace_warehouse(accounts_df, deals_df.where("deal_id <= 5"))
    db.replace_warehouse(accounts_df, deals_df)
    with pytest.raises(Exception, match="duplicate key"):
        db.replace_warehouse(accounts_df.limit(1), deals_df.union(deals_df))
    assert list(map(rows_of, db.read_warehouse(spark))) == list(map(rows_of, boundary))


def test_ambiguous_dst_timestamps_round_trip_through_database(spark):
    dst_overlap_deals = [
        make_deal(hour, created_at=parse_utc(f"2025-11-02T0{hour}:30"))
        for hour in (5, 6)
    ]
    accounts_df = table(spark, "accounts", [])
    deals_df = table(spark, "deals", dst_overlap_deals)
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    try:
        db = database.create_embedded_database(spark)
        db.write_warehouse(accounts_df, deals_df)
        assert_same_rows(db.read_warehouse(spark)[1], deals_df)
    finally:
        timezone_cls.setDefault(original_timezone)


def test_embedded_database_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(database, "runs_in_one_process", lambda _spark: False)
    with pytest.raises(RuntimeError, match=database.URL_SETTING):
        database.create_embedded_database(spark)
