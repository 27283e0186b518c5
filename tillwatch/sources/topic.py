"""The transactions topic, backed by Kafka or by a directory when no broker is available."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, encode, lit, pmod

from tillwatch.functions.columns import floor_div
from tillwatch.operators.events import encode_events
from tillwatch.operators.ordering import with_presorted_row_number, with_row_number
from tillwatch.schemas import EVENT_COLUMNS, TABLES
from tillwatch.scratch import materialize
from tillwatch.sources.feed import LATEST, SegmentLog
from tillwatch.sources.tables import BOUNDED_BATCHES, ROWS_PER_BATCH

PARTITIONS = 6

# Producer settings: wait for all replicas, retry, and compress small batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.linger.ms": "5",
    "kafka.compression.type": "gzip",
}

# Skip offsets deleted by retention instead of failing, and split a backlog across several micro-batches.
CONSUMER_OPTIONS = {
    "failOnDataLoss": "false",
    "maxOffsetsPerTrigger": str(ROWS_PER_BATCH),
}

# Maximum number of messages a task sends to Kafka, which also bounds the duplicates from a task retry.
MESSAGES_PER_WAVE = 1_000_000


def _assign_partitions(
    events: DataFrame, partitions: int, in_time_ranges: bool
) -> DataFrame:
    """Add partition_no and a 1-based sequence `number` within each partition, ordered by event_time.

    Events are hash-partitioned by sender, or by transaction_id if the sender is null. Set `in_time_ranges`
    to skip the shuffle when the input is already range-partitioned by event_time and checkpointed.
    """
    partition_no = pmod(
        F.hash(coalesce("name_orig", "transaction_id")), lit(partitions)
    )
    keyed_df = events.select(*EVENT_COLUMNS, partition_no.alias("partition_no"))
    sort_keys = ["event_time", "transaction_id", "name_orig"]
    if in_time_ranges:
        return with_presorted_row_number(
            keyed_df, "number", sort_keys, within="partition_no"
        )
    return with_row_number(keyed_df, "number", sort_keys, within=["partition_no"])


@dataclass(frozen=True)
class FolderTopic:
    """A topic with partitions and offsets, stored as a segment log of gzip-compressed Parquet files."""

    spark: SparkSession
    path: str
    partitions: int = PARTITIONS
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def feed(self) -> SegmentLog:
        """The segment log that stores the messages."""
        return SegmentLog(self.spark, self.path, TABLES["topic_messages"])

    def reader_options(self) -> dict[str, str]:
        """Return the file source options. The per-trigger file and byte limits are mutually exclusive."""
        return {
            **({} if "maxFilesPerTrigger" in self.options else BOUNDED_BATCHES),
            **self.options,
        }

    def publish(self, events: DataFrame, in_time_ranges: bool = False) -> None:
        """Append events, assigning the next offsets of each partition in event_time order.

        Offsets define the ordering, so multiple tasks can write to the same partition.
        """
        segment_log = self.feed
        numbered_df = _assign_partitions(events, self.partitions, in_time_ranges)
        last_offset = lit(-1)
        if segment_log.next_segment():
            # One row per partition, so it is small enough to broadcast.
            last_offsets_df = (
                segment_log.read()
                .groupBy("partition_no")
                .agg(F.max("msg_offset").alias("last_offset"))
            )
            numbered_df = numbered_df.join(
                broadcast(last_offsets_df), "partition_no", "left"
            )
            last_offset = coalesce("last_offset", last_offset)
        messages = encode_events(numbered_df).withColumns(
            {"msg_offset": last_offset + col("number"), "arrived_at": col("event_time")}
        )
        segment_log.append(messages, compression="gzip")

    def read(self) -> DataFrame:
        """Read all messages."""
        return self.feed.read()

    def read_stream(
        self, starting: str = LATEST, checkpoint: str | None = None
    ) -> DataFrame:
        """Read messages as a stream. A previously used checkpoint takes precedence over `starting`."""
        return self.feed.read_stream(starting, checkpoint, self.reader_options())


def iter_kafka_batches(
    events: DataFrame, partitions: int, in_time_ranges: bool = False
) -> Iterator[DataFrame]:
    """Yield events as batches of Kafka sink records, which must be sent sequentially.

    Brokers order messages by arrival, so only one task at a time may write to a partition. Sorting and
    encoding run across the cluster, and each batch gives that task a bounded range of records to send.
    """
    records = encode_events(
        _assign_partitions(events, partitions, in_time_ranges)
    ).select(
        encode("msg_key", "UTF-8").alias("key"),
        encode("msg_value", "UTF-8").alias("value"),
        col("partition_no").alias("partition"),
        "number",
        floor_div(col("number") - 1, MESSAGES_PER_WAVE).alias("wave"),
    )
    staged_df = materialize(records, "outbox", partition_by=["wave"])
    num_batches = staged_df.agg(F.max("wave") + 1).first()[0] or 0
    for batch_index in range(num_batches):
        batch_df = staged_df.filter(col("wave") == batch_index).repartitionById(
            partitions, "partition"
        )
        yield batch_df.sortWithinPartitions("number").drop("number", "wave")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the topic message schema."""
    return records.select(
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the spark-sql-kafka connector."""

    spark: SparkSession
    servers: str
    name: str = "transactions"
    partitions: int = PARTITIONS
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **CONSUMER_OPTIONS,
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
            **self.options,
        }

    def publish(self, events: DataFrame, in_time_ranges: bool = False) -> None:
        """Publish events in event_time order within each partition."""
        for records in iter_kafka_batches(events, self.partitions, in_time_ranges):
            records.write.format("kafka").options(**self.writer_options()).save()

    def read(self) -> DataFrame:
        """Read all messages that the topic retains."""
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def read_stream(
        self, starting: str = LATEST, checkpoint: str | None = None
    ) -> DataFrame:
        """Read messages as a stream. The Kafka source tracks its own offsets in the query's checkpoint."""
        reader = self.spark.readStream.format("kafka").options(**self.reader_options())
        return from_kafka_records(reader.option("startingOffsets", starting).load())


Topic = FolderTopic | KafkaTopic
