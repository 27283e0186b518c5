"""Archive a table of web pages as WARC records and list the contents of an archive."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    when,
)

from tillwatch.llm.content_archive import ContentArchive, content_address
from tillwatch.llm.corpus import deduplicate_by_id
from tillwatch.llm.tasks import stage, join_group_summary
from tillwatch.llm.texts import text_or_empty
from tillwatch.llm.warc import warc_field
from tillwatch.operators.joins import hot_keys, salted_join

# Standard WARC profile URI for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PAGE_ID_FIELD = "Page-ID"


def archive_pages(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 1000
) -> ContentArchive:
    """Write one record per page (page_id, url, html) to a new archive, with the UTF-8 html as its payload.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest page_id is
    written as a response record and the others as revisit records referring to it. Smaller duplicates are all
    written as responses, but their payload is still stored only once.

    Null html is treated as empty. A null or empty url becomes about:blank, and whitespace in a url is
    percent-encoded. Null and duplicate ids are handled by `deduplicate_by_id`. Empty input produces an empty
    archive.
    """
    pages = deduplicate_by_id(pages, "page_id", "html")
    payload = text_or_empty("html").cast("binary")
    page_digests = stage(
        pages.select(
            "page_id",
            "url",
            content_address(payload).alias("digest"),
            sha1(payload).alias("sha1"),
            length(payload).alias("n_bytes"),
        ),
        "page-digests",
    )
    duplicate_groups = (
        page_digests.filter(col("n_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = coalesce(col("original") != col("page_id"), lit(False))
    headers = join_group_summary(
        page_digests, duplicate_groups, "digest", "page_id", "left"
    ).select(
        _build_record_header(is_revisit, captured_at).alias("header"),
        when(is_revisit, content_address(lit(b"")))
        .otherwise(col("digest"))
        .alias("digest"),
    )
    revisit_payload = pages.sparkSession.range(1, numPartitions=1).select(lit(b""))
    return ContentArchive.create(
        headers, pages.select(payload.alias("payload")).union(revisit_payload), folder
    )


def list_pages(records: DataFrame) -> DataFrame:
    """Return page metadata for the records (header, payload) written by `archive_pages`.

    The columns are page_id, payload_bytes, payload_digest (SHA-1 in hex), record_type, refers_to and url.
    Size and digest are computed from the payload itself. Revisits use the payload of the referenced response.
    """
    metadata = stage(
        records.select(
            warc_field(_PAGE_ID_FIELD).cast("long").alias("page_id"),
            struct(
                length("payload").cast("long").alias("bytes"),
                sha1("payload").alias("digest"),
            ).alias("own"),
            warc_field("WARC-Type").alias("record_type"),
            warc_field("WARC-Target-URI").alias("url"),
            warc_field("WARC-Record-ID").alias("record_id"),
            warc_field("WARC-Refers-To").alias("response_id"),
        ),
        "warc-records",
    )
    responses = metadata.select("record_id", "page_id", "own").toDF(
        "response_id", "refers_to", "full"
    )
    revisits = metadata.filter(isnotnull("response_id"))
    # Salt the join to handle skew: a large share of revisits may refer to one response, such as an error page.
    revisits = salted_join(
        revisits,
        responses,
        "response_id",
        hot_keys(revisits, "response_id"),
        ["record_id"],
        "left",
    )
    non_revisits = metadata.filter(isnull("response_id")).withColumn("full", col("own"))
    return non_revisits.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        col("full.bytes").alias("payload_bytes"),
        col("full.digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def _record_id(page_id_col: str, date: str) -> Column:
    """Derive a deterministic UUID from the page id and capture time, so that reruns are byte-identical."""
    hex_digest = sha2(concat_ws(" ", lit(date), col(page_id_col)), 256)
    return regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _format_header_fields(
    first_line: str, fields: Mapping[str, Column | str]
) -> Column:
    """Format a header block, omitting fields with null values."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _build_record_header(is_revisit: Column, captured_at: datetime) -> Column:
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    http_header = _format_header_fields(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("n_bytes")},
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", date),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original", date)),
        _PAGE_ID_FIELD: col("page_id"),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("n_bytes")),
    }
    return concat(_format_header_fields("WARC/1.1", warc_fields), http_header).cast(
        "binary"
    )
