"""A content-addressed web archive that deduplicates payloads by SHA-256 digest.

    <folder>/payloads      digest and payload, bucketed by digest
    <folder>/records       the exact header of every record, with its payload's digest and reference count
    <folder>/archive.json  the number of buckets; written last, so it marks a complete archive

Payloads are shuffled once, on write. Reconstructing the records shuffles only the headers.
"""

import json
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    least,
    lit,
    pmod,
    raise_error,
    sha2,
    unhex,
    when,
)

from tillwatch.llm.tasks import (
    releasing_shuffles,
    stage,
    join_group_summary,
    write_table,
)
from tillwatch.scratch import external_table_name
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.files import SharedPath

_PAYLOADS = "digest binary, payload binary"
_RECORDS = "digest binary, header binary, uses long"


def content_address(payload: Column | str) -> Column:
    """Return the SHA-256 digest used as a payload's storage key."""
    return unhex(sha2(payload, 256))


class ContentArchive:
    """A content-addressed archive in a directory on shared storage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = SharedPath(spark, folder)

    @classmethod
    def from_records(cls, records: DataFrame, folder: str) -> Self:
        """Archive (header, payload) records, such as those from `read_warc`. Nulls are treated as empty bytes.

        Duplicate records are preserved and reference the same stored payload.
        """
        header, payload = (
            coalesce(name, lit(b"")).alias(name) for name in ("header", "payload")
        )
        headers = stage(
            records.select(header, content_address(payload).alias("digest")), "headers"
        )
        return cls.create(headers, records.select(payload), folder)

    @classmethod
    def create(cls, headers: DataFrame, payloads: DataFrame, folder: str) -> Self:
        """Write a new archive from headers (header, digest) and payloads (payload), which may contain duplicates.

        Payloads with the same digest are compared byte by byte, so a hash collision fails the job instead of
        losing data.
        """
        spark = headers.sparkSession
        archive = cls(spark, folder)
        n_buckets = get_shuffle_partitions(spark)
        if archive._folder.names():
            raise FileExistsError(f"{folder} is not empty")

        all_equal = F.min("payload") == F.max("payload")
        distinct_payloads = payloads.groupBy(
            content_address("payload").alias("digest")
        ).agg(
            when(all_equal, F.min("payload"))
            .otherwise(raise_error("Two payloads share a digest"))
            .alias("payload")
        )
        with external_table_name(spark) as table_name, releasing_shuffles(spark):
            writer = (
                distinct_payloads.write.bucketBy(n_buckets, "digest")
                .sortBy("digest")
                .option("compression", "zstd")
            )
            writer.saveAsTable(
                table_name, "parquet", path=(archive._folder / "payloads").qualified()
            )
        duplicate_counts = (
            headers.groupBy("digest").agg(count("*").alias("uses")).filter("uses > 1")
        )
        records = join_group_summary(
            headers, duplicate_counts, "digest", "header", "left"
        ).fillna({"uses": 1})
        write_table(
            records.select("digest", "header", "uses"), str(archive._folder / "records")
        )
        (archive._folder / "archive.json").remember(json.dumps({"buckets": n_buckets}))
        return archive

    def payloads(self) -> DataFrame:
        """Read the distinct payloads as a bucketed table, so Spark can reuse the partitioning by digest."""
        n_buckets = int(
            json.loads((self._folder / "archive.json").read_text())["buckets"]
        )
        location = (
            (self._folder / "payloads")
            .qualified()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with external_table_name(self._spark) as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({_PAYLOADS}) USING parquet "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {n_buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table_name)

    def records(self, skew_threshold: int = 256) -> DataFrame:
        """The original records (header, payload). A payload that is missing or damaged fails the job.

        The records of a payload with more than `uses_per_task` uses are dealt over many tasks, and each of
        those gets a copy of it.
        """
        headers = self._spark.read.schema(_RECORDS).parquet(
            str(self._folder / "records")
        )
        payloads = self.payloads()
        unskewed_df = headers.filter(col("uses") <= skew_threshold).join(
            payloads, "digest", "left"
        )

        n_salts = least(
            ceil(col("uses") / skew_threshold),
            lit(16 * get_shuffle_partitions(self._spark)),
        )
        skewed_df = headers.filter(col("uses") > skew_threshold).withColumn(
            "salt", pmod(F.hash("header"), n_salts)
        )
        salted_payloads = (
            skewed_df.select("digest", "salt").distinct().join(payloads, "digest")
        )
        joined_df = unskewed_df.unionByName(
            skewed_df.join(salted_payloads, ["digest", "salt"], "left").drop("salt")
        )

        error_message = concat(
            lit("The payload "), F.hex("digest"), lit(" is missing or damaged")
        )
        verified_payload = when(
            content_address("payload") == col("digest"), col("payload")
        )
        return joined_df.select(
            "header",
            verified_payload.otherwise(raise_error(error_message)).alias("payload"),
        )
