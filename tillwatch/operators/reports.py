"""Reports for dashboards and analysts: KPIs, feeds, lookups and transaction velocity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    transform,
    try_element_at,
    unix_micros,
    when,
)

from tillwatch.functions.clock import MICROS_PER_MINUTE, bucket_start, add_seconds
from tillwatch.functions.columns import floor_to, ratio
from tillwatch.functions.severity import CRITICAL, SEVERITIES, is_rule_alert
from tillwatch.functions.text import (
    format_time_of_day,
    format_currency,
    format_two_decimals,
)
from tillwatch.operators.current import get_current_alerts, get_current_transactions
from tillwatch.operators.ordering import get_top_rows, with_row_number
from tillwatch.schemas import ALERT_COLUMNS, PAYMENT_TYPES, TRANSACTION_COLUMNS

LEDGER_ROWS = 60
ALERT_FEED_ROWS = 25
VELOCITY_BUCKETS = 30
VELOCITY_SECONDS = 2


def count_column(name: str) -> str:
    """Return the counter column name for a payment type or severity."""
    return f"{name.lower()}_count"


def _count_aggregates(column: str, values: Sequence[str]) -> list[Column]:
    return [
        count_if(col(column) == value).alias(count_column(value)) for value in values
    ]


def compute_kpi_counters(scored: DataFrame) -> DataFrame:
    """Aggregate rule-scored events into one row of counts: total, alerts, per type and per severity."""
    return scored.agg(
        F.count("*").alias("total_scored"),
        count_if(is_rule_alert()).alias("total_alerts"),
        *_count_aggregates("type", PAYMENT_TYPES),
        *_count_aggregates("severity", SEVERITIES),
    )


def with_alert_rate(counters: DataFrame) -> DataFrame:
    """Add alert_rate_pct after the two total columns."""
    total_columns = ["total_scored", "total_alerts"]
    rate = (ratio("total_alerts", "total_scored") * 100).alias("alert_rate_pct")
    return counters.select(
        *total_columns,
        rate,
        *(name for name in counters.columns if name not in total_columns),
    )


def summarize_kpis(scored: DataFrame) -> DataFrame:
    """Return the scored event count, rule alert count and alert rate."""
    return with_alert_rate(
        compute_kpi_counters(scored).select("total_scored", "total_alerts")
    )


def _unpivot_counters(values: Sequence[str]) -> Column:
    return inline(
        array(
            *(
                struct(lit(v).alias("name"), col(count_column(v)).alias("n"))
                for v in values
            )
        )
    )


def compute_type_mix(payments: DataFrame) -> DataFrame:
    """Return each known type's count, including zeros, and its percentage of the largest count."""
    counters = payments.agg(*_count_aggregates("type", PAYMENT_TYPES))
    unpivoted = counters.select(
        _unpivot_counters(PAYMENT_TYPES).alias("type", "txn_count"),
        greatest(*counters.columns).alias("largest"),
    )
    return unpivoted.select(
        "type",
        "txn_count",
        (ratio("txn_count", "largest") * 100).alias("pct_of_largest"),
    )


def compute_severity_mix(scored: DataFrame) -> DataFrame:
    """Return each severity's count, including zeros, and its share of the rows with a non-null severity."""
    counters = scored.agg(
        *_count_aggregates("severity", SEVERITIES), F.count("severity").alias("graded")
    )
    unpivoted = counters.select(
        _unpivot_counters(SEVERITIES).alias("severity", "event_count"), "graded"
    )
    return unpivoted.select(
        "severity",
        "event_count",
        ratio("event_count", "graded").alias("severity_share"),
    )


def ledger_view(scored: DataFrame, identity: str) -> DataFrame:
    """Format rule-scored events as ledger rows for display."""
    severity = col("severity")
    return scored.select(
        identity,
        format_time_of_day("event_time").alias("time_text"),
        "type",
        concat("name_orig", lit(" → "), "name_dest").alias("accounts_text"),
        format_currency("amount").alias("amount_text"),
        format_two_decimals("rule_score").alias("score_text"),
        when(severity == CRITICAL, "FLAGGED")
        .when(severity.isNotNull(), "WATCH")
        .alias("stamp"),
    )


def transaction_velocity(
    df: DataFrame, seconds: int = 60, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows in each non-empty event-time bucket."""
    return (
        df.dropna(subset="event_time")
        .groupBy(*by, bucket_start("event_time", seconds).alias("bucket_start"))
        .agg(F.count("*").alias("txn_count"))
    )


def count_latest_buckets(
    events: DataFrame, seconds: int = VELOCITY_SECONDS, n: int = VELOCITY_BUCKETS
) -> DataFrame:
    """Compute `transaction_velocity` for only the latest event's bucket and the `n` before it."""
    cutoff = events.agg(
        add_seconds(bucket_start(F.max("event_time"), seconds), -n * seconds)
    )
    return transaction_velocity(
        events.filter(col("event_time") >= cutoff.scalar()), seconds
    )


def closed_buckets(
    buckets: Column, seconds: int = VELOCITY_SECONDS, n: int = VELOCITY_BUCKETS
) -> Column:
    """Return the `n` buckets before the latest, oldest first, with empty buckets zero-filled.

    Input and result are arrays of (bucket_start, txn_count). The latest bucket is excluded as it is still open.
    """
    latest_start = array_max(buckets["bucket_start"])
    counts = map_from_entries(buckets)

    def build_bucket(offset: Column) -> Column:
        start = add_seconds(latest_start, offset * seconds)
        count = coalesce(try_element_at(counts, start), lit(0))
        return struct(start.alias("bucket_start"), count.alias("txn_count"))

    return transform(
        F.filter(sequence(lit(-n), lit(-1)), lambda _: latest_start.isNotNull()),
        build_bucket,
    )


def compute_recent_velocity(
    events: DataFrame, seconds: int = VELOCITY_SECONDS, n: int = VELOCITY_BUCKETS
) -> DataFrame:
    """Return the event counts of the last `n` closed buckets, numbered from the oldest."""
    latest_buckets = count_latest_buckets(events, seconds, n).agg(
        collect_list(struct("*")).alias("buckets")
    )
    exploded = latest_buckets.select(
        posexplode(closed_buckets(col("buckets"), seconds, n)).alias("place", "bucket")
    )
    return exploded.select((col("place") + 1).alias("bucket_no"), "bucket.*")


def _prune_to_latest_keys(write_log: DataFrame, n: int) -> DataFrame:
    """Filter a write log to a subset that contains every write of its `n` latest keys.

    event_time is part of the key, so the `n` latest minutes with a write contain at least `n` keys,
    and older writes do not need to be deduplicated.
    """
    minutes = write_log.select(
        floor_to(unix_micros("event_time"), MICROS_PER_MINUTE).alias("minute")
    ).distinct()
    cutoff_micros = (
        minutes.orderBy(desc("minute")).limit(n).agg(F.min("minute")).first()[0]
    )
    return write_log.filter(
        col("event_time") >= timestamp_micros(lit(cutoff_micros).cast("long"))
    )


def latest_transactions(txn_writes: DataFrame, n: int = LEDGER_ROWS) -> DataFrame:
    """Return the `n` latest stored transactions from their write log."""
    transactions = get_current_transactions(
        _prune_to_latest_keys(txn_writes, n)
    ).select(*TRANSACTION_COLUMNS)
    return get_top_rows(
        transactions, n, [desc("event_time"), "transaction_id", "name_orig", "txn_date"]
    )


def get_latest_alerts(alert_writes: DataFrame, n: int = ALERT_FEED_ROWS) -> DataFrame:
    """Return the `n` latest stored alerts from their write log."""
    alerts = get_current_alerts(_prune_to_latest_keys(alert_writes, n)).select(
        *ALERT_COLUMNS
    )
    return get_top_rows(alerts, n, [desc("event_time"), "transaction_id", "alert_date"])


def _rank_newest_first(df: DataFrame) -> DataFrame:
    return with_row_number(df, "row_no", [desc("event_time"), "transaction_id"])


def get_account_activity(transactions: DataFrame, day: date, account: str) -> DataFrame:
    """Return all of an account's transactions for the given day, newest first."""
    condition = (col("txn_date") == day) & (col("name_orig") == account)
    return _rank_newest_first(
        transactions.filter(condition).select(*TRANSACTION_COLUMNS)
    )


def get_alerts_for_day(alerts: DataFrame, day: date) -> DataFrame:
    """Return all alerts for the given day, newest first."""
    return _rank_newest_first(
        alerts.filter(col("alert_date") == day).select(*ALERT_COLUMNS)
    )


def build_batch_metric_series(metrics: DataFrame) -> DataFrame:
    """Return the batch metrics with a point_no that orders each day's batches."""
    key_columns = ["metric_date", "batch_id"]
    numbered = with_row_number(
        metrics, "point_no", ["batch_id"], within=["metric_date"]
    )
    return numbered.select(*key_columns, *numbered.drop(*key_columns).columns)
