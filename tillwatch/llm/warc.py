"""Distributed reader and writer for WARC files (ISO 28500).

A record is stored as two byte strings. `header` holds everything before the payload: the WARC fields and, for
HTTP messages, the status line and headers. The original record is exactly header + payload + two CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    substring_index,
)

from tillwatch.llm.tasks import create_file, open_file, write_table
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.sources.files import SharedPath

_DOUBLE_CRLF = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_MANIFEST_FILE = "files.parquet"
_BYTES_PER_BATCH = 8 << 20


def warc_field(name: str, header: Column | str = "header") -> Column:
    """Extract a WARC field's value, or null if it is missing. HTTP headers with the same name are ignored."""
    fields = substring_index(concat(header).cast("string"), _DOUBLE_CRLF.decode(), 1)
    return nullif(
        regexp_extract(fields, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def write_warc(records: DataFrame, folder: str, file_bytes: int = 1 << 30) -> DataFrame:
    """Write (header, payload) records to a new folder and return the manifest: name, n_records and n_bytes.

    Each record is a separate gzip member, as archive tools expect. A task rolls over to a new file after
    `file_bytes`. Files are named by partition id, so a retried task overwrites its own output. The manifest
    is stored in the folder as `files.parquet` and is complete only once all files are written.
    """
    output_dir = SharedPath(records.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    output_dir.make_folder()
    write_partition = partial(_write_warc_files, output_dir.uri(), file_bytes)
    manifest_df = records.select("header", "payload").mapInArrow(
        write_partition, "name string, n_records long, n_bytes long"
    )
    return write_table(manifest_df, str(output_dir / _MANIFEST_FILE))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read (header, payload) records from the .warc and .warc.gz files in a folder.

    Files are streamed, so they can be any size. A truncated or malformed file fails the job.
    If `write_warc` wrote a manifest, only the listed files are read, skipping orphan files from failed tasks.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    files_df = files_df.select("_metadata.file_path", "_metadata.file_name")
    manifest_path = SharedPath(spark, folder) / _MANIFEST_FILE
    if manifest_path.exists():
        manifest_df = broadcast_if_small(
            spark.read.schema("name string").parquet(str(manifest_path))
        )
        files_df = files_df.join(
            manifest_df, col("file_name") == col("name"), "left_semi"
        )
    return files_df.mapInArrow(_read_warc_files, "header binary, payload binary")


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record in an uncompressed stream."""
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {header[:40]!r}")
        while not header.endswith(_DOUBLE_CRLF) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise ValueError(
                f"This WARC record does not end where its length says: {header[:200]!r}"
            )
        http_header_end = (
            block.find(_DOUBLE_CRLF) if _HTTP_CONTENT.search(header) else -1
        )
        payload_start = (
            http_header_end + len(_DOUBLE_CRLF) if http_header_end >= 0 else 0
        )
        yield header + block[:payload_start], block[payload_start:]


def _write_warc_files(
    folder_uri: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gzip_members = (
        gzip.compress(
            header.as_py() + payload.as_py() + _DOUBLE_CRLF, compresslevel=4, mtime=0
        )
        for batch in batches
        for header, payload in zip(batch["header"], batch["payload"])
    )
    for file_index, first_member in enumerate(gzip_members):
        name = f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
        n_records = 0
        n_bytes = 0
        with create_file(folder_uri, name) as file:
            for member in chain([first_member], gzip_members):
                n_records, n_bytes = n_records + 1, n_bytes + file.write(member)
                if n_bytes >= file_bytes:
                    break
        yield pa.record_batch(
            {"name": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _read_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in chain.from_iterable(batch["file_path"].to_pylist() for batch in batches):
        with pa.input_stream(
            open_file(uri), compression="gzip" if uri.endswith(".gz") else None
        ) as stream:
            records, buffered_bytes = [], 0
            for header, payload in parse_records(io.BufferedReader(stream, 1 << 20)):
                records.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
            if records:
                yield pa.RecordBatch.from_pylist(records)
