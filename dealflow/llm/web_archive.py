"""Archive web pages as WARC files with deduplicated payloads, and list the contents of an archive."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.columns import join_null_safe, coalesce_empty
from dealflow.llm.tables import read_corpus_table
from dealflow.llm.warc_source import read_warc, write_warc
from dealflow.operators.joins import skew_aware_join
from dealflow.sources import files
from dealflow.sources.scratch import Workspace, materialize, create_temp_folder

# WARC header that stores a record's page_id.
PAGE_ID_HEADER = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_shared_bytes: int = 0,
) -> None:
    """Atomically write one record per row ``(page_id, url, html)`` to a new folder. Other columns are ignored.

    Identical payloads of at least ``min_shared_bytes`` are deduplicated: the page with the highest ID becomes a
    ``response`` record and the others become ``revisit`` records that refer to it. ``captured_at`` defaults to now.

    A null ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``. Null IDs sort lowest.
    Rows with the same ID and payload each produce a record, with the same type and record ID.
    Payloads are never truncated. Empty input produces an empty folder, which reads back as zero records.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        coalesce_empty("html").cast("binary").alias("payload"),
    )
    rows = rows.withColumn("sha1", F.sha1("payload"))
    with Workspace() as workspace, files.staged(
        pages.sparkSession, folder
    ) as staging_path:
        digests = workspace.store(
            rows.where(F.length("payload") >= min_shared_bytes).select(
                "page_id", "sha1"
            )
        )
        digest_stats = digests.groupBy("sha1").agg(
            F.max("page_id").alias("original"), F.count("*").alias("pages")
        )
        duplicates = skew_aware_join(
            digests,
            workspace.store(digest_stats.where("pages > 1")),
            "sha1",
            spread_by="page_id",
        )
        revisits = (
            duplicates.where(~F.col("page_id").eqNullSafe(F.col("original")))
            .drop("pages")
            .distinct()
        )
        flagged_pages = join_null_safe(
            rows, workspace.store(revisits), ("page_id", "sha1"), "left"
        )
        write_warc(
            _to_warc_records(flagged_pages, captured_at or datetime.now(UTC)),
            staging_path,
        )


def list_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)`` for each archived record.

    Size and digest (Base32 SHA-1) are computed from the stored payload. Revisits use the payload of the referenced
    response; if that response is missing from the archive, size, digest and ``refers_to`` are null.
    """

    def read_by_type(record_type: str, *columns: str) -> DataFrame:
        read_columns = ("record_type", "headers", "target_uri", *columns)
        records = read_warc(
            spark, folder, read_columns, where=F.col("record_type") == record_type
        )
        page_id = F.try_element_at("headers", F.lit(PAGE_ID_HEADER.lower())).try_cast(
            "bigint"
        )
        return records.select(
            page_id.alias("page_id"),
            "record_type",
            F.col("target_uri").alias("url"),
            *columns,
        )

    payload_stats = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "sha1": F.sha1("payload"),
    }
    responses = materialize(
        read_by_type("response", "record_id", "payload")
        .withColumns(payload_stats)
        .drop("payload")
    )
    revisits = materialize(
        read_by_type("revisit", "refers_to").withColumnRenamed("refers_to", "record_id")
    )

    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_stats
    )
    resolved = skew_aware_join(
        revisits,
        originals.dropDuplicates(["record_id"]),
        "record_id",
        spread_by="page_id",
        how="left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        _base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def _to_warc_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = F.col("original").isNotNull()
    url = F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank"))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.replace(
            F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    http_head = F.concat(
        F.lit(_HTTP_HEAD), F.length("payload").cast("string"), F.lit("\r\n\r\n")
    ).cast("binary")
    return pages.select(
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.when(is_revisit, http_head)
        .otherwise(F.concat(http_head, "payload"))
        .alias("block"),
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page ID and digest, so a revisit can reference its response without a join."""
    digest = F.md5(F.concat_ws(":", page_id_col, "sha1"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32, encoding every ten hex digits as eight characters."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def query_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages to a temporary folder and read back the record metadata for each page."""
    archive_path = f"{create_temp_folder(spark)}/archive"
    archive_pages(read_corpus_table(spark, folder, "pages"), archive_path)
    return list_archived_pages(spark, archive_path)
