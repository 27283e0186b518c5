"""Live dashboard with running totals, ledger, alert feed and velocity for the rule-scored stream.

All aggregates are mergeable: counts are additive, and the latest N rows or buckets overall come from the
latest N of each input. The state is therefore a single bounded row that each batch updates incrementally.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tillwatch.functions.severity import SEVERITIES, is_rule_alert
from tillwatch.operators import reports
from tillwatch.operators.alerts import score_by_rules
from tillwatch.schemas import (
    DOUBLE,
    LONG,
    PAYMENT_TYPES,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillwatch.scratch import persisted
from tillwatch.sources.snapshots import SnapshotStore
from tillwatch.sources.store import Batch
from tillwatch.streaming.runner import (
    DEFAULT_TRIGGER,
    bind_output_to_checkpoint,
    start_foreach_batch,
)

_COUNTERS = (
    "total_scored",
    "total_alerts",
    *map(reports.count_column, (*PAYMENT_TYPES, *SEVERITIES)),
)
_ENTRY_SCHEMA = build_schema(
    arrival_id=LONG,
    transaction_id=STRING,
    event_time=TIMESTAMP,
    type=STRING,
    name_orig=STRING,
    name_dest=STRING,
    amount=DOUBLE,
    rule_score=DOUBLE,
    severity=STRING,
)
_ARRAY_COLUMNS = {
    "ledger": ArrayType(_ENTRY_SCHEMA),
    "alerts": ArrayType(_ENTRY_SCHEMA),
    "buckets": ArrayType(build_schema(bucket_start=TIMESTAMP, txn_count=LONG)),
}
_STATE_SCHEMA = build_schema(**dict.fromkeys(_COUNTERS, LONG), **_ARRAY_COLUMNS)


def _latest_first_sort_keys(entry: Column | DataFrame) -> list[Column]:
    """Return ascending sort keys that order feed structs or rows latest first, with null times and IDs last."""
    event_time = entry["event_time"]
    transaction_id = entry["transaction_id"]
    tiebreaker = entry["arrival_id"].alias("arrival_id")
    return [
        event_time.isNull(),
        -unix_micros(event_time),
        transaction_id.isNull(),
        transaction_id,
        tiebreaker,
    ]


def _merge_feed(
    scored_df: DataFrame, state_df: DataFrame, feed_column: str, max_rows: int
) -> Column:
    entries = scored_df.unionByName(state_df.select(inline(feed_column)))
    return (
        entries.orderBy(*_latest_first_sort_keys(entries))
        .limit(max_rows)
        .agg(collect_list(struct("*")))
        .scalar()
    )


def _merge_buckets(scored_df: DataFrame, state_df: DataFrame) -> Column:
    return (
        reports.count_latest_buckets(scored_df)
        .union(state_df.select(inline("buckets")))
        .groupBy("bucket_start")
        .agg(F.sum("txn_count").alias("txn_count"))
        .orderBy(desc("bucket_start"))
        .limit(reports.VELOCITY_BUCKETS + 1)
        .agg(collect_list(struct("*")))
        .scalar()
    )


def _sum_counters() -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNTERS]


def _compute_next_state(state_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    array_columns = {
        "ledger": _merge_feed(scored_df, state_df, "ledger", reports.LEDGER_ROWS),
        "alerts": _merge_feed(
            scored_df.filter(is_rule_alert()),
            state_df,
            "alerts",
            reports.ALERT_FEED_ROWS,
        ),
        "buckets": _merge_buckets(scored_df, state_df),
    }
    return (
        reports.compute_kpi_counters(scored_df)
        .unionByName(state_df.select(*_COUNTERS))
        .agg(*_sum_counters())
        .withColumns(array_columns)
    )


def _sorted_arrival_ids(feed_column: str) -> Column:
    return sort_array(
        transform(feed_column, lambda entry: struct(*_latest_first_sort_keys(entry)))
    )["arrival_id"]


class LiveDashboard:
    """A dashboard backed by snapshots in `folder`. Any process can read it while the query is running."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = f"{folder}/dashboard"
        self._snapshots = SnapshotStore(spark, self._folder, _STATE_SCHEMA)

    def start(
        self, events: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start publishing a snapshot after each micro-batch of events."""
        bind_output_to_checkpoint(events.sparkSession, self._folder, checkpoint)
        return start_foreach_batch(
            score_by_rules(events).select(*_ENTRY_SCHEMA.names),
            self._fold,
            checkpoint,
            trigger,
        )

    def snapshot(self) -> DataFrame:
        """Return the current dashboard as a single row, with zeros and empty arrays before the first event."""
        array_columns = [
            flatten(collect_list(name)).alias(name) for name in _ARRAY_COLUMNS
        ]
        return reports.with_alert_rate(
            self._snapshots.latest()
            .agg(*_sum_counters(), *array_columns)
            .select(
                *_COUNTERS,
                _sorted_arrival_ids("ledger").alias("ledger_ids"),
                _sorted_arrival_ids("alerts").alias("alert_ids"),
                reports.closed_buckets(col("buckets"))["txn_count"].alias("velocity"),
            )
        )

    def ledger(self) -> DataFrame:
        """Return recent events as formatted lines, latest first."""
        return self._lines("ledger")

    def alert_feed(self) -> DataFrame:
        """Return recent alerts as formatted lines, latest first."""
        return self._lines("alerts")

    def _lines(self, feed_column: str) -> DataFrame:
        entries = self._snapshots.latest().select(inline(feed_column))
        return reports.ledger_view(
            entries.orderBy(*_latest_first_sort_keys(entries)), "arrival_id"
        )

    def _fold(self, scored_df: DataFrame, batch: Batch) -> None:
        with persisted(scored_df):
            self._snapshots.publish(
                _compute_next_state(self._snapshots.before(batch), scored_df), batch
            )
