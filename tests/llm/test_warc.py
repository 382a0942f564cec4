"""Tests for WARC reading and writing. All pages and archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from dealflow.llm.tables import CORPUS_SCHEMAS
from dealflow.llm.warc_records import encode_record, read_records
from dealflow.llm.warc_source import WarcReader, WarcWriter, read_warc
from dealflow.llm.web_archive import (
    archive_pages,
    list_archived_pages,
    query_archived_pages,
)
from tests.llm.support import (
    assert_matches_sql_on_samples,
    create_dataframe,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support import parse_utc, rows_of

PAGES_SCHEMA = CORPUS_SCHEMAS["pages"]
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\né"
FOLDED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nX: 1\r\n 2\r\n\r\n"
ID_SCHEMA = StructType().add("record_id", StringType())


def make_gzip_member(record_id, record_type, block=b"", uri=None):
    content_type = (
        "application/http; msgtype=response"
        if block.startswith(b"HTTP/")
        else "text/plain"
    )
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": uri,
    }
    return encode_record(
        [*headers.items(), ("Content-Type", content_type)], block, level=1
    )


MEMBERS = [
    make_gzip_member("a", "warcinfo", b"software: test"),
    make_gzip_member(
        "b",
        "response",
        FOLDED_HTTP_HEADER + RECORD_LIKE_PAYLOAD.encode(),
        "http://b.example",
    ),
    make_gzip_member("c", "response", b"HTTP/1.1 404 Gone\r\n\r\n", "http://c.example"),
]
LAYOUTS = {
    "with lengths": b"".join(MEMBERS),
    "plain": gzip.decompress(b"".join(MEMBERS)),
    "one member": gzip.compress(gzip.decompress(b"".join(MEMBERS))),
    "mixed members": MEMBERS[0]
    + gzip.compress(gzip.decompress(MEMBERS[1]))
    + MEMBERS[2],
}


def read_ids_in_range(archive, start, end):
    return [
        record.headers["warc-record-id"]
        for record in read_records(io.BytesIO(archive), start, end)
    ]


def read_all_ids(reader):
    return [
        record_id
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for record_id in batch[0].to_pylist()
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_payloads_can_be_read_or_skipped_in_any_layout(layout):
    assert [
        record.headers["warc-record-id"]
        for record in read_records(io.BytesIO(LAYOUTS[layout]))
    ] == list("abc")
    assert [
        (*record.http, record.payload)
        for record in read_records(io.BytesIO(LAYOUTS[layout]))
    ] == [
        (None, {}, b"software: test"),
        (200, {"x": "1 2"}, RECORD_LIKE_PAYLOAD.encode()),
        (404, {}, b""),
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_each_record_exactly_once_for_any_split_offset(layout):
    for split_offset in range(1, len(LAYOUTS[layout]) + 1):
        assert read_ids_in_range(LAYOUTS[layout], 0, split_offset) + read_ids_in_range(
            LAYOUTS[layout], split_offset, None
        ) == list("abc")


@pytest.mark.parametrize("with_lengths", [True, False])
def test_splits_large_file_into_partitions_and_ignores_nested_archives(
    tmp_path, with_lengths
):
    # Compression level 0 stores the nested archive's gzip members verbatim in the outer file.
    blocks = (LAYOUTS["with lengths"] * (400 if i % 20 == 0 else i) for i in range(60))
    members = [
        encode_record([("WARC-Record-ID", str(i))], block, level=0)
        for i, block in enumerate(blocks)
    ]
    if not with_lengths:
        members = [
            gzip.compress(gzip.decompress(member), compresslevel=0)
            for member in members
        ]
    (tmp_path / "large.warc.gz").write_bytes(b"".join(members))

    reader = WarcReader({"path": str(tmp_path), "partitionBytes": "50000"}, ID_SCHEMA)
    assert sorted(read_all_ids(reader), key=int) == [str(i) for i in range(60)]
    assert (
        max(sum(map(len, reader.read(partition))) for partition in reader.partitions())
        < 15
    )


@pytest.mark.parametrize("partition_bytes", ["50", "5000"])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_file_raises_error_with_file_name(tmp_path, layout, partition_bytes):
    (tmp_path / "short.warc").write_bytes(LAYOUTS[layout][:-20])
    with pytest.raises(ValueError, match="short.warc is damaged"):
        read_all_ids(
            WarcReader(
                {"path": str(tmp_path), "partitionBytes": partition_bytes}, ID_SCHEMA
            )
        )


def test_checksum_detects_corrupted_byte_for_any_payload_length():
    for length in range(4000, 5100):
        corrupted_member = encode_record([], b"a" * length, level=0).replace(
            b"aaa", b"aba", 1
        )
        with pytest.raises(zlib.error, match="incorrect data check"):
            [record.payload for record in read_records(io.BytesIO(corrupted_member))]


def test_rejects_header_injection():
    with pytest.raises(ValueError, match="line break"):
        make_gzip_member("a\r\nWARC-Type: response", "metadata")


@pytest.mark.parametrize(
    ("test", "ids"),
    [
        (api.EqualTo(("record_type",), "response"), "bc"),
        (api.Not(api.StringStartsWith(("target_uri",), "http://b")), "c"),
        (api.IsNull(("target_uri",)), "a"),
        (api.GreaterThanOrEqual(("http_status",), 400), "c"),
        (api.In(("record_id",), ("a", "c", None)), "ac"),
        (api.Not(api.In(("record_id",), ("a", None))), ""),
    ],
)
def test_header_filters_are_pushed_down_with_sql_semantics(tmp_path, test, ids):
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(MEMBERS))
    reader = WarcReader({"path": str(tmp_path), "pushFilters": "true"}, ID_SCHEMA)
    payload_filter = api.IsNotNull(("payload",))
    assert reader.pushFilters([test, payload_filter]) == [payload_filter]
    assert read_all_ids(reader) == list(ids)


def test_files_are_rolled_hidden_until_committed_and_packed_into_partitions(
    spark, tmp_path
):
    options = {
        "path": f"file:{tmp_path}/a b",
        "fileBytes": "3000",
        "partitionBytes": "7000",
    }
    rows = [
        ([("WARC-Record-ID", str(i))], random.Random(i).randbytes(1000))
        for i in range(12)
    ]
    batches = (
        create_dataframe(spark, rows, "headers map<string,string>, block binary")
        .toArrow()
        .to_batches()
    )
    writer = WarcWriter(options)
    reader = WarcReader(options, ID_SCHEMA)
    _uncommitted_message = writer.write(iter(batches))
    retry_message = writer.write(iter(batches))
    assert read_all_ids(reader) == []

    writer.commit([retry_message])
    assert [len(partition.value) for partition in reader.partitions()] == [2, 2]
    assert sorted(map(int, read_all_ids(reader))) == list(range(12))


def test_pruned_payloads_are_not_decoded_and_downstream_filters_are_independent(
    spark, tmp_path
):
    corrupted_member = bytearray(
        make_gzip_member("d", "resource", generate_random_text(1, 20_000).encode())
    )
    corrupted_member[-5000:-8] = b"\xff" * 4992
    (tmp_path / "crawl.warc.gz").write_bytes(corrupted_member + b"".join(MEMBERS))
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).collect()

    assert rows_of(read_warc(spark, str(tmp_path), ["record_id"])) == list(zip("abcd"))
    responses = read_warc(
        spark, str(tmp_path), where=F.col("record_type") == "response"
    )
    union_df = responses.where("http_status = 200").union(
        responses.where("http_status = 404")
    )
    assert rows_of(union_df, "record_id", "payload") == [
        ("b", RECORD_LIKE_PAYLOAD.encode()),
        ("c", b""),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_payloads_and_handles_edge_case_rows(spark, target):
    def compute_size_and_digest(html):
        return (
            len(html.encode()),
            base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
        )

    large_payload = generate_random_text(1, 300_000)
    rows = [
        (page_id, "http://a.example", RECORD_LIKE_PAYLOAD)
        for page_id in (None, *range(40), 0, 39)
    ]
    rows += [
        (50, None, None),
        (51, "http://b.example/\r\nX: y", ""),
        (52, "", large_payload),
    ]
    archive_pages(
        add_conflicting_columns(
            create_dataframe(spark, rows, PAGES_SCHEMA), "payload sha1"
        ),
        target,
        parse_utc("2026-01-02"),
        min_shared_bytes=1,
    )

    revisit_fields = (
        *compute_size_and_digest(RECORD_LIKE_PAYLOAD),
        "revisit",
        39,
        "http://a.example",
    )
    assert rows_of(list_archived_pages(spark, target)) == [
        *((page_id, *revisit_fields) for page_id in (None, 0, *range(39))),
        *[
            (
                39,
                *compute_size_and_digest(RECORD_LIKE_PAYLOAD),
                "response",
                None,
                "http://a.example",
            )
        ]
        * 2,
        (50, *compute_size_and_digest(""), "response", None, "about:blank"),
        (
            51,
            *compute_size_and_digest(""),
            "response",
            None,
            "http://b.example/%0D%0AX: y",
        ),
        (52, *compute_size_and_digest(large_payload), "response", None, ""),
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(target).glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC-Date: 2026-01-02T00:00:00Z\r\n") == len(rows)
    assert decompressed.count(RECORD_LIKE_PAYLOAD.encode()) == 2


def test_empty_input_archives_no_pages(spark, target):
    archive_pages(create_dataframe(spark, [], PAGES_SCHEMA), target)
    assert list_archived_pages(spark, target).isEmpty()


def test_query_matches_reference_sql(spark):
    assert_matches_sql_on_samples(spark, query_archived_pages)
