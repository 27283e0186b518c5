"""Deduplicate producer resends in the event stream, so that counters and alerts see each event once.

Deliveries are grouped by event and arrival-time bucket, with buckets as long as the deduplication window. Only
the first delivery in a bucket is emitted, and only if the event's previous delivery is outside the window.
An event that is resent indefinitely therefore costs one row per task and bucket.
"""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import (
    MICROS_PER_SECOND,
    bucket_start,
    micros_between,
    utc_date,
)
from tillwatch.schemas import (
    DATE,
    EVENT_COLUMNS,
    LONG,
    MONEY_COLUMNS,
    PAYMENT_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillwatch.scratch import persisted
from tillwatch.sources.snapshots import SnapshotStore
from tillwatch.sources.store import Batch, ParquetTable, TableSpec
from tillwatch.streaming.runner import (
    DEFAULT_TRIGGER,
    bind_output_to_checkpoint,
    start_foreach_batch,
)

DEDUP_WINDOW_SECONDS = 600

_DELIVERY_COLUMNS = {"arrival_id": LONG, "arrived_at": TIMESTAMP, **EVENT_COLUMNS}
_DEDUP_KEY_COLUMNS = {
    "transaction_id": STRING,
    "event_time": TIMESTAMP,
    **PAYMENT_COLUMNS,
}
# Columns that can differ between duplicates. Includes the money columns, since grouping normalizes -0.0 to 0.0.
_PER_DELIVERY_COLUMNS = [
    name
    for name in _DELIVERY_COLUMNS
    if name not in _DEDUP_KEY_COLUMNS or name in MONEY_COLUMNS
]
_DEDUPLICATED_EVENTS = TableSpec(
    "events",
    {"arrival_date": DATE, **_DELIVERY_COLUMNS},
    ("arrival_date", "arrival_id"),
    "arrival_date",
)


class EventDeduplicator:
    """Drops a delivery if the same event was last delivered at most `window_seconds` earlier.

    The deduplication key is the transaction id, event time and payment columns; labels are ignored. Distinct
    payments that share an id are kept, as are all deliveries with a null id. State holds only events in the window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = DEDUP_WINDOW_SECONDS,
    ) -> None:
        self._horizon_seconds = window_seconds
        self._passed = ParquetTable(spark, folder, _DEDUPLICATED_EVENTS)
        self.remembered = SnapshotStore(
            spark,
            f"{folder}/recent_events",
            build_schema(**_DEDUP_KEY_COLUMNS, arrived_at=TIMESTAMP),
        )

    def start(
        self, events: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the deduplication query. Micro-batches must be in arrival order."""
        bind_output_to_checkpoint(events.sparkSession, self._passed.path, checkpoint)
        return start_foreach_batch(
            events.select(*_DELIVERY_COLUMNS), self._filter, checkpoint, trigger
        )

    def passed(self) -> DataFrame:
        """Return the deduplicated deliveries written so far, with their original values."""
        return self._passed.read_merged().drop("arrival_date")

    def _filter(self, deliveries: DataFrame, batch: Batch) -> None:
        window_micros = self._horizon_seconds * MICROS_PER_SECOND
        has_id = isnotnull("transaction_id")
        # Rows from state have a null arrival_id, so they sort first on ties and are not emitted again.
        first_delivery = min_by(
            struct(*_PER_DELIVERY_COLUMNS), struct("arrived_at", "arrival_id")
        )
        buckets = (
            deliveries.filter(has_id)
            .unionByName(self.remembered.before(batch), allowMissingColumns=True)
            .groupBy(
                *_DEDUP_KEY_COLUMNS,
                bucket_start("arrived_at", self._horizon_seconds).alias("slot"),
            )
            .agg(first_delivery.alias("first"), F.max("arrived_at").alias("last_at"))
            .withColumns({name: col("first")[name] for name in _PER_DELIVERY_COLUMNS})
            .drop("first")
        )
        window_spec = Window.partitionBy(*_DEDUP_KEY_COLUMNS).orderBy("slot")
        gap_micros = micros_between(lag("last_at").over(window_spec), "arrived_at")
        with_gaps = buckets.withColumns(
            {"pause": gap_micros, "is_last": lead("slot").over(window_spec).isNull()}
        )

        with persisted(deliveries), persisted(with_gaps):
            # Observe the latest arrival time during the write. A maximum is unaffected by task retries.
            max_arrival = Observation()
            observed = with_gaps.observe(
                max_arrival, F.max(unix_micros("last_at")).alias("micros")
            )
            new_events = observed.filter(
                isnotnull("arrival_id")
                & (isnull("pause") | (col("pause") > window_micros))
            )
            deduplicated = new_events.select(*_DELIVERY_COLUMNS).union(
                deliveries.filter(~has_id)
            )
            self._passed.upsert(
                deduplicated.withColumn("arrival_date", utc_date("arrived_at")),
                batch=batch,
            )

            latest_arrival = timestamp_micros(lit(max_arrival.get["micros"]).cast(LONG))
            recent = with_gaps.filter(
                col("is_last")
                & (micros_between("last_at", latest_arrival) <= window_micros)
            )
            self.remembered.publish(
                recent.select(*_DEDUP_KEY_COLUMNS, col("last_at").alias("arrived_at")),
                batch,
            )
