"""Broker health metrics computed from raw monitoring samples.

Targets are scraped at different times, so samples are aligned to ten-second
slots. A non-finite value marks a series as stale.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillwatch.functions.clock import MICROS_PER_HOUR, MICROS_PER_SECOND
from tillwatch.functions.columns import any_of, floor_div, floor_to, is_finite

SERIES_KEY = (
    "metric",
    "job_name",
    "target_name",
    "topic",
    "partition_no",
    "consumer_group",
)
TOPIC = "transactions"

SLOT = 10 * MICROS_PER_SECOND
RATE_LOOKBACK = 60 * MICROS_PER_SECOND
GAUGE_LOOKBACK = 300 * MICROS_PER_SECOND

# Long series are partitioned into time blocks, each with a copy of the preceding lookback window.
_BLOCK_DURATION = 10 * RATE_LOOKBACK


def _is_metric(metric: str, topic: str | None = None) -> Column:
    condition = col("metric") == metric
    return condition if topic is None else condition & (col("topic") == topic)


def _sum_latest_per_slot(
    samples: DataFrame, condition: Column, output_col: str, by: tuple[str, ...] = ()
) -> DataFrame:
    """Sum the latest finite value of each series per slot, and count the contributing series."""
    slot = timestamp_micros(floor_to(unix_micros("ts"), SLOT)).alias("slot_start")
    return (
        samples.filter(condition & is_finite("sample_value"))
        .groupBy(slot, *SERIES_KEY)
        .agg(max_by("sample_value", "ts").alias("value"))
        .groupBy("slot_start", *by)
        .agg(count("*").alias("series_count"), F.sum("value").alias(output_col))
    )


def consumer_lag(samples: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Compute each consumer group's total lag on a topic per slot."""
    return _sum_latest_per_slot(
        samples,
        _is_metric("consumergroup_lag", topic),
        "total_lag",
        by=("consumer_group",),
    )


def partitions_online(samples: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Count the series reporting a topic and sum their partition counts per slot."""
    return _sum_latest_per_slot(
        samples, _is_metric("partitions", topic), "partition_total"
    )


def under_replicated(samples: DataFrame) -> DataFrame:
    """Count the under-replicated partitions across all topics per slot."""
    return _sum_latest_per_slot(
        samples, _is_metric("under_replicated"), "under_replicated"
    )


def target_health(samples: DataFrame) -> DataFrame:
    """Return each target's status at its latest scrape and the time it was last up."""
    value = col("sample_value")
    return (
        samples.filter(_is_metric("up") & is_finite(value))
        .groupBy("job_name", "target_name")
        .agg(
            F.max("ts").alias("last_scrape"),
            max_by(value, struct("ts", -value)).alias("up_value"),
            F.max(when(value == 1, col("ts"))).alias("last_up"),
        )
    )


def _series_block_window() -> Window:
    return Window.partitionBy(*SERIES_KEY, "block").orderBy("time")


def _get_offset_readings(samples: DataFrame, topic: str) -> DataFrame:
    """Return a topic's deduplicated finite offset samples, with time in epoch microseconds."""
    offsets = samples.filter(
        _is_metric("current_offset", topic) & is_finite("sample_value")
    )
    return offsets.select(
        *SERIES_KEY, unix_micros("ts").alias("time"), "sample_value"
    ).distinct()


def _downsample_readings(readings: DataFrame, slot: Column) -> DataFrame:
    """Drop the intermediate readings of each non-decreasing run of counter values within a slot.

    These readings do not affect rates. Slots are downsampled in parallel, so a dense series is distributed
    across many tasks. Rows with a null value are markers that only prevent their neighbours from being dropped.
    """
    value = col("sample_value")
    slot_window = Window.partitionBy(*SERIES_KEY, "slot").orderBy("time", value)
    is_intermediate = value.between(
        lag(value).over(slot_window), lead(value).over(slot_window)
    )
    is_required = value.isNotNull() & ~is_intermediate.eqNullSafe(True)
    return (
        readings.withColumn("slot", slot)
        .withColumn("matters", is_required)
        .filter("matters")
        .select(*readings.columns)
    )


def _compute_counter_deltas(readings: DataFrame) -> DataFrame:
    """Add each reading's increase since the previous reading, taken at previous_time.

    A decrease is treated as a counter reset: reset_from holds the old value and increase holds the new
    one. Rows flagged is_copy are duplicates that only fill their block's lookback window.
    """
    time, value = col("time"), col("sample_value")
    source_block = floor_div(time, _BLOCK_DURATION)
    previous = lag(value).over(_series_block_window())
    blocks = explode(
        sequence(source_block, floor_div(time + RATE_LOOKBACK, _BLOCK_DURATION))
    )
    return readings.withColumn("block", blocks).withColumns(
        {
            "is_copy": col("block") != source_block,
            "previous_time": lag(time).over(_series_block_window()),
            "increase": when(value >= previous, value - previous)
            .when(value < previous, value)
            .otherwise(0.0),
            "reset_from": when(value < previous, previous).otherwise(0.0),
        }
    )


def _downsample_for_lookbacks(readings: DataFrame) -> DataFrame:
    """Downsample readings, keeping the first one in the lookback window of each slot's last reading."""
    slot = floor_to(col("time"), SLOT)
    markers = (
        readings.groupBy(*SERIES_KEY, slot)
        .agg((F.max("time") - RATE_LOOKBACK).alias("time"))
        .select(*SERIES_KEY, "time")
    )
    return _downsample_readings(
        readings.unionByName(markers, allowMissingColumns=True), slot
    )


def ingest_rate(samples: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Compute a topic's messages per second for each slot, over the minute before each series' latest sample.

    A rate needs only the first and last samples in its lookback window, plus a correction for counter
    resets between them. Each slot's last sample emits a marker row at the start of its lookback window.
    The marker is backfilled from the next sample, which avoids summing every delta in the window.
    """
    time, value = col("time"), col("sample_value")
    reading = struct(
        time, value, F.sum("reset_from").over(_series_block_window()).alias("lost")
    )
    is_last_in_slot = coalesce(
        lead(time).over(_series_block_window()) >= floor_to(time, SLOT) + SLOT,
        lit(True),
    )
    readings = _compute_counter_deltas(
        _downsample_for_lookbacks(_get_offset_readings(samples, topic))
    ).select(
        *SERIES_KEY,
        "block",
        reading.alias("last"),
        (is_last_in_slot & ~col("is_copy")).alias("has_rate")
    )

    first = col("first")
    last = col("last")
    is_marker = col("back") > 0
    time_shifts = when(col("has_rate"), lit([0, RATE_LOOKBACK])).otherwise(lit([0]))
    backfill_window = Window.partitionBy(*SERIES_KEY, "block").orderBy(
        desc(last["time"] - col("back")), "back"
    )
    next_reading = F.last(when(~is_marker, last), ignorenulls=True).over(
        backfill_window
    )
    increase = (last["sample_value"] - first["sample_value"]) + (
        last["lost"] - first["lost"]
    )
    seconds = (last["time"] - first["time"]) / MICROS_PER_SECOND
    return (
        readings.withColumn("back", explode(time_shifts))
        .withColumn("first", next_reading)
        .filter(is_marker & (seconds > 0))
        .groupBy(timestamp_micros(floor_to(last["time"], SLOT)).alias("slot_start"))
        .agg(
            count("*").alias("series_count"),
            F.sum(increase / seconds).alias("events_per_second"),
        )
    )


def _ceil_to_slot(time: Column) -> Column:
    return floor_to(time + (SLOT - 1), SLOT)


def _explode_instants(
    df: DataFrame, start: Column, end: Column, period: tuple[int, int]
) -> DataFrame:
    """Repeat each row for every slot boundary in `period` from `start` (inclusive) to `end` (exclusive)."""
    first = greatest(_ceil_to_slot(start), lit(period[0]))
    last = least(end - 1, lit(period[1]))
    return df.withColumn(
        "instant", explode(when(first <= last, sequence(first, last, lit(SLOT))))
    )


def _compute_rate_contributions(
    samples: DataFrame, topic: str, period: tuple[int, int]
) -> DataFrame:
    readings = _downsample_readings(
        _get_offset_readings(samples, topic), _ceil_to_slot(col("time"))
    )
    # A delta contributes to every instant whose lookback window contains both of its readings.
    deltas = _compute_counter_deltas(readings).filter(
        ~col("is_copy") & isnotnull("previous_time")
    )
    seconds = F.sum(col("time") - col("previous_time")) / MICROS_PER_SECOND
    return (
        _explode_instants(
            deltas, col("time"), col("previous_time") + RATE_LOOKBACK, period
        )
        .groupBy(*SERIES_KEY, "instant")
        .agg((F.sum("increase") / seconds).alias("value"))
        .select(
            "instant",
            lit("ingest_rate").alias("panel"),
            lit("").alias("legend"),
            "value",
        )
    )


def _compute_gauge_contributions(
    samples: DataFrame, topic: str, period: tuple[int, int]
) -> DataFrame:
    panel_filters = {
        "consumer_lag": _is_metric("consumergroup_lag", topic),
        "partitions_online": _is_metric("partitions", topic),
        "under_replicated": _is_metric("under_replicated"),
        "target_health": _is_metric("up"),
    }
    valid_from = col("since")
    # A value is valid until the next sample or until it expires. The window has one row per series and instant.
    next_valid_from = lead(valid_from).over(
        Window.partitionBy(*SERIES_KEY).orderBy(valid_from)
    )
    gauges = (
        samples.filter(any_of(panel_filters.values()))
        .groupBy(*SERIES_KEY, _ceil_to_slot(unix_micros("ts")).alias("since"))
        .agg(max_by("sample_value", "ts").alias("value"))
        .withColumn("before", least(next_valid_from, valid_from + GAUGE_LOOKBACK))
        .filter(is_finite("value"))
    )
    panel = coalesce(
        *(when(condition, name) for name, condition in panel_filters.items())
    )
    legend = coalesce(
        when(panel_filters["consumer_lag"], col("consumer_group")),
        when(panel_filters["target_health"], col("target_name")),
        lit(""),
    )
    forward_filled = _explode_instants(gauges, valid_from, col("before"), period)
    return forward_filled.select(
        "instant", panel.alias("panel"), legend.alias("legend"), "value"
    )


def broker_panels(
    samples: DataFrame, topic: str = TOPIC, span: int = MICROS_PER_HOUR
) -> DataFrame:
    """Evaluate the five dashboard panels at every slot boundary in the last `span` microseconds.

    Unlike the per-slot series, panels forward-fill gauge values across missed scrapes.
    """
    end = samples.agg(floor_to(unix_micros(F.max("ts")), SLOT)).first()[0] or 0
    period = (end - span + SLOT, end)
    min_ts, max_ts = (
        timestamp_micros(lit(time)) for time in (period[0] - GAUGE_LOOKBACK, end)
    )
    recent_samples = samples.filter(col("ts").between(min_ts, max_ts))

    panel = col("panel")
    panel_value = (
        when(panel == "partitions_online", count("*"))
        .when(panel == "target_health", F.min("value"))
        .otherwise(F.sum("value"))
    )
    return (
        _compute_gauge_contributions(recent_samples, topic, period)
        .unionByName(_compute_rate_contributions(recent_samples, topic, period))
        .groupBy(timestamp_micros("instant").alias("eval_ts"), "panel", "legend")
        .agg(panel_value.alias("panel_value"))
    )
