"""Lossless round-trip tests for WARC files and the content-addressed archive. All pages and URLs are synthetic."""

import gzip
import hashlib
import io
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id, substring

from tests.llm.support import index_by_id, create_df, generate_text
from tillwatch.llm import content_archive
from tillwatch.llm.content_archive import ContentArchive
from tillwatch.llm.page_archive import archive_pages, list_pages
from tillwatch.llm.warc import parse_records, read_warc, warc_field, write_warc

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


def build_warc_record(record_type, content_type, block):
    header = f"WARC/1.0\r\nwarc-type:  {record_type}\r\nContent-Type: {content_type}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


THIRD_PARTY_RECORDS = [
    build_warc_record(
        "warcinfo", "application/warc-fields", b"software: test\r\n\r\nmore"
    ),
    build_warc_record(
        "response",
        "application/http",
        b"HTTP/1.0 200 OK\r\nPage-ID: 1\r\n\r\n" + bytes(range(256)),
    ),
    build_warc_record("resource", "image/png", bytes(range(256))),
    build_warc_record(
        "resource", "text/plain", build_warc_record("resource", "text/plain", b"nested")
    ),
    *[build_warc_record("metadata", "text/plain", b"")] * 30,
]


def pages(spark, rows):
    return create_df(spark, "page_id long, url string, html string", rows).withColumn(
        "digest", lit("extra")
    )


@pytest.mark.parametrize("uses_per_task", [256, 1])
def test_third_party_records_round_trip_byte_for_byte(spark, tmp_path, uses_per_task):
    source_dir = tmp_path / "crawl 1"
    source_dir.mkdir()
    (source_dir / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (source_dir / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    ContentArchive.from_records(
        read_warc(spark, str(source_dir)), str(tmp_path / "it's")
    )

    archive = ContentArchive(spark, str(tmp_path / "it's"))
    files = write_warc(
        archive.records(uses_per_task), str(tmp_path / "out 1"), file_bytes=1000
    ).collect()
    warc_bytes = b"".join(
        gzip.decompress((tmp_path / "out 1" / file.name).read_bytes()) for file in files
    )
    assert sorted(
        header + payload + b"\r\n\r\n"
        for header, payload in parse_records(io.BytesIO(warc_bytes))
    ) == sorted(2 * THIRD_PARTY_RECORDS)
    assert (
        sum(file.n_records for file in files) == 2 * len(THIRD_PARTY_RECORDS)
        and max(file.n_bytes for file in files) < 1500
    )
    assert archive.payloads().count() == 4
    fields_df = (
        archive.records()
        .select(warc_field("WARC-Type"), warc_field("Page-ID"))
        .distinct()
    )
    assert set(fields_df.collect()) == {
        (record_type, None)
        for record_type in ("warcinfo", "response", "resource", "metadata")
    }


def test_only_large_duplicates_become_revisits_of_highest_page_id(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = generate_text(1, 200_000)
    html_by_id = {
        1: large_html,
        9: large_html,
        4: large_html,
        2: small_html,
        3: small_html,
        5: None,
        6: "",
        7: long_html,
        8: "\r\n\r\nWARC/1.1\r\n",
    }
    url_by_id = {1: None, 2: "", 3: "http://example.org/é a\r\nWARC-Type: revisit"}
    rows = [
        (page_id, url_by_id.get(page_id, "http://example.org/"), html)
        for page_id, html in html_by_id.items()
    ]
    archive = archive_pages(
        pages(spark, [*rows, rows[0], (None, None, large_html)]),
        str(tmp_path / "archive"),
        CAPTURED_AT,
    )
    write_warc(archive.records(), str(tmp_path / "warc"))
    (tmp_path / "warc/of-a-failed-task.warc").write_bytes(THIRD_PARTY_RECORDS[1])

    pages_by_id = index_by_id(
        list_pages(read_warc(spark, str(tmp_path / "warc"))), "page_id"
    )
    assert pages_by_id.keys() == html_by_id.keys() and archive.payloads().count() == 5
    for page_id, row in pages_by_id.items():
        payload = (html_by_id[page_id] or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        assert (row["record_type"], row["refers_to"]) == (
            ("revisit", 9) if page_id in (1, 4) else ("response", None)
        )
    escaped_url = "http://example.org/é%20a%0D%0AWARC-Type:%20revisit"
    assert [pages_by_id[page_id]["url"] for page_id in url_by_id] == [
        "about:blank",
        "about:blank",
        escaped_url,
    ]


def test_list_pages_spreads_revisits_of_one_response_across_tasks(
    spark, tmp_path, like_a_cluster
):
    archive = archive_pages(
        pages(spark, [(page_id, None, "gone") for page_id in range(6000)]),
        str(tmp_path),
        CAPTURED_AT,
        4,
    )
    rows = (
        list_pages(archive.records()).withColumn("task", spark_partition_id()).collect()
    )
    assert Counter((row.payload_bytes, row.refers_to) for row in rows) == {
        (4, 5999): 5999,
        (4, None): 1,
    }
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def test_empty_input_creates_empty_archive_that_is_not_overwritten(spark, tmp_path):
    write_warc(
        archive_pages(
            pages(spark, []), str(tmp_path / "archive"), CAPTURED_AT
        ).records(),
        str(tmp_path / "warc"),
    )
    assert list_pages(read_warc(spark, str(tmp_path / "warc"))).isEmpty()
    with pytest.raises(FileExistsError):
        archive_pages(pages(spark, []), str(tmp_path / "archive"), CAPTURED_AT)


def test_detects_corrupted_payload(spark, tmp_path):
    records_df = create_df(spark, "header binary, payload binary", [(b"head", b"body")])
    archive = ContentArchive.from_records(records_df, str(tmp_path / "good"))
    assert archive.records().collect() == [(b"head", b"body")]
    # Copy the archive and deliberately corrupt its payload.
    for path in (tmp_path / "good").rglob("[!._]*.*"):
        target_path = tmp_path / "bad" / path.relative_to(tmp_path / "good")
        target_path.parent.mkdir(parents=True, exist_ok=True)
        target_path.write_bytes(path.read_bytes())
        if path.parent.name == "payloads":
            pq.write_table(
                pq.read_table(path).set_column(1, "payload", pa.array([b"bodx"])),
                target_path,
            )
    with pytest.raises(Exception, match="missing or damaged"):
        ContentArchive(spark, str(tmp_path / "bad")).records().collect()


def test_rejects_digest_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        content_archive, "content_address", lambda payload: substring(payload, 1, 1)
    )
    records_df = create_df(
        spark, "header binary, payload binary", [(b"1", b"ab"), (b"2", b"ac")]
    )
    with pytest.raises(Exception, match="share a digest"):
        ContentArchive.from_records(records_df, str(tmp_path))


@pytest.mark.parametrize(
    "content", [THIRD_PARTY_RECORDS[1][:-9], THIRD_PARTY_RECORDS[1][:30], b"junk\r\n"]
)
def test_rejects_truncated_or_malformed_file(content):
    with pytest.raises(ValueError, match="WARC record"):
        list(parse_records(io.BytesIO(content)))
