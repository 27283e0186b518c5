"""Tests for reading history CSV files. All valid and malformed lines are synthetic."""

import csv
import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import PAYMENT, collect_column, records, settings
from tillwatch.jobs.history import History
from tillwatch.operators import joins
from tillwatch.operators.history import SOURCE_COLUMN_MAP
from tillwatch.schemas import HISTORY_COLUMNS
from tillwatch.sources.history import read_history_lines

HEADER = ",".join(SOURCE_COLUMN_MAP)
VALID_LINE = "1,PAYMENT,1e3,C1,5000,4000.,M2,.0,+1000,0,0"


def scan(spark, data_dir):
    return History.from_files(spark, str(data_dir / "*.csv*")).scan(
        str(data_dir / "output")
    )


def write_csv(path, rows, header, **dialect):
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, **dialect)
        writer.writerow(header)
        writer.writerows(
            [row.get(SOURCE_COLUMN_MAP.get(name), "a, b") for name in header]
            for row in rows
        )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_csv_round_trip_with_any_column_order(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    names = [
        "C1",
        " padded ",
        'say "hi", twice',
        '"',
        ",",
        "\\",
        "Ｍ\U0001f600",
        'x"' * 20_000,
        None,
    ]
    rows = [
        {
            **PAYMENT,
            "name_orig": name,
            "amount": 10.0**i / 3,
            "is_fraud": i % 3,
            "is_flagged_fraud": None,
        }
        for i, name in enumerate(names, -6)
    ]
    write_csv(tmp_path / "a.csv", rows, list(SOURCE_COLUMN_MAP))
    write_csv(
        tmp_path / "b.csv",
        rows,
        ["memo", *reversed(SOURCE_COLUMN_MAP)],
        quoting=csv.QUOTE_ALL,
        lineterminator="\n",
    )
    history_df = scan(spark, tmp_path).orderBy("file_id", "line_no")
    assert records(history_df.select(*HISTORY_COLUMNS)) == rows * 2


def test_malformed_lines_are_quarantined_with_location_and_reason(spark, tmp_path):
    bad_number_lines = [
        VALID_LINE.replace("1e3", text)
        for text in ("NaN", "1e999", " 1", "1d", '"1,000"', "0x1")
    ]
    lines = [
        HEADER,
        VALID_LINE,
        "",
        VALID_LINE + ",",
        HEADER,
        "2147483648" + VALID_LINE[1:],
        *bad_number_lines,
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    (tmp_path / "b.csv").write_text(f"{HEADER.lower()}\n{VALID_LINE}")

    assert collect_column(scan(spark, tmp_path), "line_no") == [2]
    rejected_df = spark.read.parquet(
        str(tmp_path / "output/rejected_lines.parquet")
    ).orderBy("file_id", "line_no")
    assert collect_column(rejected_df, "reason") == [
        "bad_shape",
        *["bad_number"] * 8,
        "bad_header",
    ]
    assert collect_column(rejected_df, "line_no") == [*range(4, 13), 2]
    assert collect_column(rejected_df, "line_text") == [*lines[3:], VALID_LINE]
    assert collect_column(rejected_df, "file_path")[-1].endswith("b.csv")


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    rng = random.Random(1)
    lines = [f"{i}," * rng.randrange(9) for i in range(3000)]
    (tmp_path / "a.csv").write_text(
        "\ufeff" + "".join(f"{line}\r\n" for line in lines),
        encoding="utf-8",
        newline="",
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"one\ntwo"))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        rows = (
            read_history_lines(spark, str(tmp_path))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert len({row.task for row in rows}) > 8
    expected = [(1, line_no, line) for line_no, line in enumerate(lines, 1)] + [
        (2, 1, "one"),
        (2, 2, "two"),
    ]
    assert sorted((row.file_id, row.line_no, row.line_text) for row in rows) == expected


def test_scan_raises_on_missing_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no history files"):
        scan(spark, tmp_path)
