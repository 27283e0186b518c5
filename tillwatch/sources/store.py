"""Keyed tables for scored transactions, alerts, metrics and counters."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    raise_error,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from tillwatch import schemas
from tillwatch.operators.current import get_latest_by_key
from tillwatch.schemas import INT, LONG, STRING, build_schema
from tillwatch.sources.files import SharedPath


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and primary key.

    `day` is the key column used for date partitioning. If unset, rows are hash-partitioned by key into `buckets`.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...]
    day: str | None = None
    buckets: int = 1


ACCOUNT_BUCKETS = 16

TRANSACTIONS = TableSpec(
    "transactions", schemas.TRANSACTION_COLUMNS, schemas.TRANSACTION_KEY, "txn_date"
)
ALERTS = TableSpec(
    "fraud_alerts", schemas.ALERT_COLUMNS, schemas.ALERT_KEY, "alert_date"
)
BATCH_METRICS = TableSpec(
    "batch_metrics",
    schemas.BATCH_METRIC_COLUMNS,
    schemas.BATCH_METRIC_KEY,
    "metric_date",
)
QUARANTINE = TableSpec(
    "quarantine", schemas.QUARANTINE_COLUMNS, schemas.QUARANTINE_KEY, "arrival_date"
)
TXN_COUNTS, FRAUD_COUNTS = (
    TableSpec(
        f"account_{counter}s",
        {"name_orig": STRING, counter: LONG},
        ("name_orig",),
        buckets=ACCOUNT_BUCKETS,
    )
    for counter in ("txn_count", "fraud_count")
)

# Skip _SUCCESS markers, which are meaningless for a table written by many jobs.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Integer columns, most significant first, that order writes to the same key.
Version = Sequence[Column | str]
# Partitions to process: dates, or bucket IDs for a table without a date partition. Empty means all.
Days = Sequence[date | str]


@dataclass(frozen=True)
class Batch:
    """The micro-batch that a write belongs to. On retry, rows from an earlier attempt may already exist."""

    id: int
    is_retry: bool = False


class Table(Protocol):
    """The scorer's interface to a table with one current row per key."""

    def read(self) -> DataFrame:
        """Return the current row for each key."""

    def upsert(
        self, df: DataFrame, version: Version = (), batch: Batch | None = None
    ) -> None:
        """Idempotently insert rows, replacing any with the same key."""


def _compute_checksum(df: DataFrame, row_hash: Column) -> Row:
    """Return an order-independent checksum: the row count and the exact sum of the row hashes."""
    return df.agg(
        count("*").alias("n_rows"),
        F.sum(row_hash.cast("decimal(38, 0)")).alias("hash_sum"),
    ).first()


class ParquetTable:
    """A Parquet-backed table with one current row per key.

    The highest version of each key wins, with ties broken by the latest write time, so
    loads can arrive out of order.

    `upsert` is merge-on-read: it appends files and `read` deduplicates by key. Its cost depends only
    on the input size, which suits micro-batches. `merge`, `compact` and `retain` rewrite the affected
    partitions and must not run concurrently with other writes to those partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{folder}/{spec.name}"
        # Every table is partitioned because Spark replaces a partition only after its rewrite completes.
        self._partition = spec.day or "bucket"
        self._file_order = list(dict.fromkeys([self._partition, *spec.key]))
        self._schema = build_schema(
            **spec.columns,
            _version=ArrayType(LONG),
            _write=build_schema(at=LONG, batch_id=LONG),
            **({} if spec.day else {self._partition: INT}),
        )
        expected_schema = build_schema(**spec.columns).simpleString() + (
            "" if spec.day else f" in {spec.buckets} buckets"
        )
        stored_schema = (SharedPath(spark, self.path) / "_schema").remember(
            expected_schema
        )
        if stored_schema != expected_schema:
            raise ValueError(
                f"{self.path} holds a table of {stored_schema}, not of {expected_schema}"
            )

    def writes(self, days: Days = ()) -> DataFrame:
        """Return the stored row versions, including superseded ones."""
        df = (
            self.spark.read.schema(self._schema)
            .parquet(self.path)
            .filter(isnotnull("_version"))
        )
        return df.filter(self._is_on(days)) if days and self.spec.day else df

    def writes_before(self, batch: Batch, keys_df: DataFrame) -> DataFrame:
        """Return the row versions that earlier batches wrote for the given distinct keys.

        Previous attempts of `batch` are excluded. Only the partitions for those keys are scanned.
        """
        days = self.days_of(keys_df.withColumns(self._bucket()))
        prior_df = self.writes().filter(
            self._is_on(days) & (col("_write.batch_id") < batch.id)
        )
        return prior_df.join(keys_df, list(self.spec.key))

    def winners(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate to the latest version of each key. Rows keep their version if written back."""
        return get_latest_by_key(versions_df, self.spec.key, "_version", "_write.at")

    def read(self) -> DataFrame:
        """Return the current row for each key. Filters on key columns are pushed down to the scan."""
        return self.winners(self.writes()).select(*self.spec.columns)

    def read_merged(self, days: Days = ()) -> DataFrame:
        """Read without deduplicating. Only valid for partitions with no `upsert` since their last rewrite."""
        return self.writes(days).select(*self.spec.columns)

    def read_with_batch_id(self) -> DataFrame:
        """Return the current rows with the batch_id that wrote each, or null if written outside a micro-batch."""
        return self.winners(self.writes()).select(*self.spec.columns, "_write.batch_id")

    def upsert(
        self, df: DataFrame, version: Version = (), batch: Batch | None = None
    ) -> None:
        """Append row versions without modifying existing files. A retried batch appends only missing rows."""
        updates_df = self._stamp(df, version, batch)
        if batch and batch.is_retry:
            updates_df = self._not_yet_written(updates_df, batch)
        if self.spec.buckets > 1:
            # Rebalance so that tasks do not each write a file to every bucket.
            updates_df = updates_df.hint("rebalance", self._partition)
        self._writer(updates_df).mode("append").parquet(self.path)

    def merge(self, df: DataFrame, version: Version = (), days: Days = ()) -> None:
        """Merge rows into their partitions in a single shuffle, leaving one stored row per key in each.

        Pass the affected partitions as `days` to avoid an extra scan of the input.
        """
        updates_df = self._stamp(df, version, None)
        days = days or self.days_of(updates_df)
        if not days:
            return
        # A row outside `days` would overwrite its entire partition. This check is not a filter because a filter
        # could be pushed down and raise on rows that are discarded upstream.
        partition_error = raise_error(
            f"A row for {self.spec.name} has no day, or the load changed while it was read"
        )
        validated_partition = when(self._is_on(days), col(self._partition)).otherwise(
            partition_error
        )
        self._rewrite(
            self.winners(
                self.writes(days).unionByName(
                    updates_df.withColumn(self._partition, validated_partition)
                )
            )
        )

    def compact(self, days: Days = ()) -> None:
        """Remove superseded rows and merge small files in the given partitions."""
        # Range partitioning by key gives a low-volume day one file and splits a skewed day or account across tasks.
        self._rewrite(
            self.winners(self.writes(days)).repartitionByRange(*self._file_order)
        )

    def retain(self, versions_df: DataFrame, days: Days) -> None:
        """Overwrite the given date partitions, keeping only the row versions in `versions_df`."""
        # Dynamic overwrite skips partitions with no rows, so add a placeholder row to each. Reads filter these out.
        placeholders_df = self.spark.range(1).select(
            explode(lit(list(map(str, days)))).alias("day")
        )
        placeholders_df = placeholders_df.select(
            col("day").cast("date").alias(self._partition)
        )
        retained_df = versions_df.filter(self._is_on(days))
        self._rewrite(
            retained_df.unionByName(placeholders_df, allowMissingColumns=True).to(
                self._schema
            )
        )

    def _stamp(self, df: DataFrame, version: Version, batch: Batch | None) -> DataFrame:
        missing_columns = self.spec.columns.keys() - df.columns
        if missing_columns:
            raise ValueError(
                f"The rows for {self.spec.name} lack the columns {sorted(missing_columns)}"
            )
        batch_id = batch.id if batch else None
        metadata_columns = {
            "_write": struct(
                lit(time.time_ns()).alias("at"), lit(batch_id).alias("batch_id")
            )
        }
        if version or "_version" not in df.columns:
            metadata_columns["_version"] = array(*version)
        return df.withColumns(metadata_columns | self._bucket()).to(self._schema)

    def _bucket(self) -> dict[str, Column]:
        return (
            {}
            if self.spec.day
            else {
                self._partition: pmod(xxhash64(*self.spec.key), lit(self.spec.buckets))
            }
        )

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`."""
        # Collect as strings because very old dates do not round-trip through literals.
        return df.agg(collect_set(self._partition).cast("array<string>")).first()[0]

    def _is_on(self, days: Days) -> Column:
        return col(self._partition).cast("string").isin(list(map(str, days)))

    def _not_yet_written(self, updates_df: DataFrame, batch: Batch) -> DataFrame:
        # Compare content as well as keys: a batch retried with a different model must store the new scores.
        content_hash = xxhash64(*self.spec.columns, "_version")
        attempts_df = self.writes(self.days_of(updates_df)).filter(
            col("_write.batch_id") == batch.id
        )
        # Writes are almost always all-or-nothing, and checksums detect both cases without shuffling the rows.
        stored_checksum = _compute_checksum(attempts_df, content_hash)
        if not stored_checksum.n_rows:
            return updates_df
        if stored_checksum == _compute_checksum(updates_df, content_hash):
            return updates_df.limit(0)

        join_keys = ["_content", *self.spec.key]
        latest_attempts_df = get_latest_by_key(
            attempts_df, [*self.spec.key, "_version"], "_write.at"
        )
        incoming_df, existing_df = (
            df.withColumn("_content", content_hash)
            for df in (updates_df, latest_attempts_df)
        )
        return incoming_df.join(
            existing_df.select(*join_keys), join_keys, "left_anti"
        ).select(*updates_df.columns)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Sorting lets key lookups skip most row groups.
        sorted_df = df.sortWithinPartitions(*self._file_order)
        return sorted_df.write.options(**_WRITE_OPTIONS).partitionBy(self._partition)

    def _rewrite(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)


@dataclass(frozen=True)
class ConnectorTable:
    """An existing table in a database that upserts by primary key, such as Cassandra."""

    spark: SparkSession
    spec: TableSpec
    format: str
    options: Mapping[str, str]

    def read(self) -> DataFrame:
        """Read the table through its connector."""
        return (
            self.spark.read.format(self.format)
            .options(**self.options)
            .load()
            .select(*self.spec.columns)
        )

    def upsert(
        self, df: DataFrame, version: Version = (), batch: Batch | None = None
    ) -> None:
        """Write the highest version of each key in `df`. Across calls, the last write wins."""
        latest_df = get_latest_by_key(df, self.spec.key, *version) if version else df
        latest_df.select(*self.spec.columns).write.format(self.format).options(
            **self.options
        ).mode("append").save()


@dataclass(frozen=True)
class TableNames:
    """The names of a store's three main tables."""

    transactions: str = TRANSACTIONS.name
    alerts: str = ALERTS.name
    metrics: str = BATCH_METRICS.name

    def specs(self) -> list[TableSpec]:
        """Return the table specs with these names applied."""
        spec_name_pairs = (
            (TRANSACTIONS, self.transactions),
            (ALERTS, self.alerts),
            (BATCH_METRICS, self.metrics),
        )
        return [replace(spec, name=name) for spec, name in spec_name_pairs]

    def open(self, spark: SparkSession, folder: str) -> list[ParquetTable]:
        """Open the tables in `folder`, creating missing ones with their declared schemas."""
        return [ParquetTable(spark, folder, spec) for spec in self.specs()]


@dataclass(frozen=True)
class Store:
    """The scorer's output tables."""

    transactions: Table
    alerts: Table
    metrics: Table
    quarantine: Table

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, names: TableNames = TableNames()
    ) -> "Store":
        """Open a Parquet-backed store in `folder`, creating missing tables with their declared schemas."""
        return cls(*names.open(spark, folder), ParquetTable(spark, folder, QUARANTINE))

    @classmethod
    def connect(
        cls,
        spark: SparkSession,
        folder: str,
        format: str,
        options: Mapping[str, str],
        table_option: str = "table",
        names: TableNames = TableNames(),
    ) -> "Store":
        """Connect to a database-backed store. `table_option` is the connector option for the table name.

        Only the quarantine table stays in `folder`, as it holds raw messages of arbitrary size.
        """
        tables = [
            ConnectorTable(spark, spec, format, {**options, table_option: spec.name})
            for spec in names.specs()
        ]
        return cls(*tables, ParquetTable(spark, folder, QUARANTINE))
