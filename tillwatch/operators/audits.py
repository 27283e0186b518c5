"""Audits for lost, duplicated or overwritten records between the feed, the topic and the store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillwatch.functions.columns import floor_div
from tillwatch.operators.current import get_latest_by_key
from tillwatch.operators.events import KEY_FIELDS
from tillwatch.operators.ordering import (
    with_cumulative_aggregates,
    max_aggregate,
    sort_into_ranges,
)
from tillwatch.schemas import PAYMENT_COLUMNS
from tillwatch.scratch import checkpoint

_OFFSETS_PER_BLOCK = 4096


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each partition.

    Messages with both adjacent offsets in their block are filtered out first, which removes nearly all rows.
    Only the remaining rows are sorted across the whole partition.
    """
    offset = col("msg_offset")
    block_window = Window.partitionBy(
        "partition_no", floor_div(offset, _OFFSETS_PER_BLOCK)
    ).orderBy(offset)
    boundaries = messages.select(
        "partition_no",
        offset,
        "arrived_at",
        (offset - lag(offset).over(block_window)).eqNullSafe(1).alias("follows"),
        (lead(offset).over(block_window) - offset).eqNullSafe(1).alias("is_followed"),
    ).filter("not (follows and is_followed)")

    ranges = sort_into_ranges(boundaries, ["msg_offset"], within=["partition_no"])
    prev_offset = col("before.msg_offset")
    return (
        with_cumulative_aggregates(
            ranges, prior={"before": max_aggregate(struct(offset, "arrived_at"))}
        )
        .filter(~col("follows") & (prev_offset + 1 < offset))
        .select(
            "partition_no",
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("missing_count"),
            col("before.arrived_at").alias("before_arrived_at"),
            col("arrived_at").alias("after_arrived_at"),
        )
    )


def compute_partition_balance(messages: DataFrame) -> DataFrame:
    """Compute each partition's load, most frequent key and number of keys shared with other partitions.

    Counts are pre-aggregated, so each key's window has at most one row per partition.
    """
    key, n = col("msg_key"), col("n")
    top_key = F.min(when(key.isNotNull(), struct((-n).alias("rank"), key)))
    partitions = checkpoint(
        messages.groupBy("partition_no", key)
        .agg(count("*").alias("n"))
        .withColumn("homes", count("*").over(Window.partitionBy(key)))
        .groupBy("partition_no")
        .agg(
            F.sum(n).alias("message_count"),
            F.sum(when(key.isNull(), n).otherwise(0)).alias("null_keys"),
            count(key).alias("distinct_keys"),
            count_if(key.isNotNull() & (col("homes") > 1)).alias("split_keys"),
            top_key["msg_key"].alias("top_key"),
            coalesce(-top_key["rank"], lit(0)).alias("top_key_count"),
        )
    )
    share = col("message_count") / partitions.agg(F.sum("message_count")).scalar()
    return partitions.select(
        *partitions.columns[:2], share.alias("message_share"), *partitions.columns[2:]
    )


def find_transaction_id_collisions(events: DataFrame) -> DataFrame:
    """Classify each duplicate transaction ID as a harmless resend or a collision between different payments.

    overwritten_payments counts the distinct payments lost because they share a store key.
    """
    distinct_payments = F.sum("payments")
    return (
        events.dropna(subset=list(KEY_FIELDS))
        .groupBy("transaction_id", "event_time", *PAYMENT_COLUMNS)
        .agg(count("*").alias("deliveries"))
        .groupBy(*KEY_FIELDS)
        .agg(F.sum("deliveries").alias("deliveries"), count("*").alias("payments"))
        .groupBy("transaction_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            distinct_payments.alias("distinct_payments"),
            count("*").alias("store_keys"),
            (distinct_payments - count("*")).alias("overwritten_payments"),
            when(distinct_payments == 1, "resend")
            .otherwise("collision")
            .alias("verdict"),
        )
        .filter(col("deliveries") > 1)
    )


def find_missing_events(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the latest delivery of each archived event that has a complete key but was never stored."""
    key_cols = list(KEY_FIELDS)
    # Deduplicate both sides by key to avoid join skew.
    archived = get_latest_by_key(events.dropna(subset=key_cols), key_cols, "arrival_id")
    stored = transactions.groupBy(*key_cols).agg(count("*").alias("_writes"))
    return (
        archived.join(stored, key_cols, "left")
        .filter(isnull("_writes"))
        .select(*events.columns)
    )


def sink_reconciliation(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Reconcile current transactions with alerts, reporting missing, stale and orphan alerts."""
    key_cols = ["event_date", "event_time", "transaction_id"]
    flags = (
        transactions.withColumnRenamed("txn_date", "event_date")
        .groupBy(*key_cols)
        .agg((count_if("is_flagged") > 0).alias("flagged"))
    )
    raised_alerts = alerts.withColumnRenamed("alert_date", "event_date").withColumn(
        "alerted", lit(True)
    )
    is_flagged = col("flagged")
    has_alert = isnotnull("alerted")
    finding = (
        when(is_flagged.isNull(), "orphan_alert")
        .when(is_flagged & ~has_alert, "missing_alert")
        .when(~is_flagged & has_alert, "stale_alert")
    )
    findings = flags.join(raised_alerts, key_cols, "full").select(
        *key_cols, finding.alias("finding"), "severity"
    )
    return findings.dropna(subset="finding")
