"""Per-account counters, baselines and sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    stack,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.functions.clock import add_seconds, utc_date
from tillwatch.operators.ordering import (
    with_cumulative_aggregates,
    sort_into_ranges,
    total,
)

# 2**14 buckets give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def count_by_account(scored: DataFrame) -> DataFrame:
    """Compute txn_count and fraud_count per sender for a batch or streaming DataFrame.

    fraud_count counts flagged payments, since live payments have no labels.
    """
    return scored.groupBy("name_orig").agg(
        F.count("*").alias("txn_count"), count_if("is_flagged").alias("fraud_count")
    )


def account_txn_counts(counts: DataFrame) -> DataFrame:
    """Select the transaction counts from `count_by_account` output."""
    return counts.select("name_orig", "txn_count")


def select_fraud_counts(counts: DataFrame) -> DataFrame:
    """Select the fraud counts from `count_by_account` output, omitting accounts that were never flagged."""
    return counts.select("name_orig", "fraud_count").filter(col("fraud_count") > 0)


def z_score(
    value: Column, mean: Column, stddev: Column, has_variance: Column
) -> Column:
    """Return the z-score of `value` against a baseline, or null unless `has_variance` is true."""
    return when(has_variance, try_divide(value - mean, stddev))


def compute_daily_baseline_deviation(transactions: DataFrame) -> DataFrame:
    """Compare each account's daily transaction count with the baseline of its prior active days.

    Counts are pre-aggregated, so even a hot account contributes only one row per day to the window.
    """
    prior_days = (
        Window.partitionBy("name_orig")
        .orderBy("txn_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    count = col("txn_count")
    mean = avg(count).over(prior_days)
    has_variance = F.min(count).over(prior_days) < F.max(count).over(prior_days)
    return (
        transactions.groupBy("name_orig", "txn_date")
        .agg(
            F.count("*").alias("txn_count"),
            count_if("is_flagged").alias("flagged_count"),
        )
        .withColumns(
            {
                "prior_days": F.count("*").over(prior_days),
                "baseline_mean": mean,
                "z_score": z_score(
                    count, mean, stddev_pop(count).over(prior_days), has_variance
                ),
            }
        )
    )


def compute_trailing_activity(
    transactions: DataFrame, window_seconds: int = 3600
) -> DataFrame:
    """Compute each sender's payment count and amount over the trailing `window_seconds` at each payment time.

    Each payment emits a positive delta at its event time and a negative one `window_seconds` later,
    so the totals are running sums and need no self-join. Amounts are summed as decimals so that
    expired payments cancel exactly.

    recent_uncounted is the number of payments in the window excluded from recent_amount: those whose
    amount is null, non-finite, 1e20 or more, or too small to represent in twelve decimal places.
    """
    is_entry = col("sign") > 0
    sign = col("sign")
    amount = col("amount").try_cast("decimal(32,12)")
    is_representable = amount.isNotNull() & ((amount != 0) | (col("amount") == 0))
    deltas = {
        "txns": sign,
        "money": coalesce(when(is_entry, amount).otherwise(-amount), lit(0)),
        "uncounted": when(is_representable, 0).otherwise(sign),
    }
    effective_time = add_seconds(
        "event_time", when(is_entry, 0).otherwise(window_seconds)
    )
    net_deltas = (
        transactions.withColumn("sign", explode(lit([1, -1])))
        .groupBy("name_orig", effective_time.alias("event_time"))
        .agg(
            count_if(is_entry).alias("txn_count"),
            *(F.sum(delta).alias(name) for name, delta in deltas.items()),
        )
    )
    sorted_deltas = sort_into_ranges(net_deltas, ["event_time"], within=["name_orig"])
    recent_amount = col("recent_money").cast("double").alias("recent_amount")
    return (
        with_cumulative_aggregates(
            sorted_deltas, running={f"recent_{name}": total(name) for name in deltas}
        )
        .filter(col("txn_count") > 0)
        .select(
            "name_orig",
            "event_time",
            "txn_count",
            "recent_txns",
            recent_amount,
            "recent_uncounted",
        )
    )


def _estimate_distinct(sketch: Column) -> Column:
    # Union the sketch with itself, because an unmerged sketch uses an order-dependent estimator.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_active_accounts(events: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct senders using one HyperLogLog sketch per day."""
    # Hash the names because the sketch skips empty strings, which are valid names.
    sketch = hll_sketch_agg(xxhash64("name_orig"), DISTINCT_SKETCH_BITS)
    daily_sketches = (
        events.dropna(subset=["event_time", "name_orig"])
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(F.count("*").alias("event_count"), sketch.alias("senders"))
    )
    # The unpartitioned window holds one row per calendar day, regardless of event volume.
    cumulative_sketch = hll_union_agg("senders").over(Window.orderBy("event_date"))
    return daily_sketches.withColumn("to_date", cumulative_sketch).select(
        "event_date",
        "event_count",
        _estimate_distinct(col("senders")).alias("daily_accounts"),
        _estimate_distinct(col("to_date")).alias("accounts_to_date"),
    )


def hot_accounts(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find senders and recipients with at least `min_share` of the rows in a batch or streaming DataFrame.

    Each side keeps one frequent-items sketch, whose size depends only on `min_share`. Its error is
    less than a quarter of `min_share`, so no account with that share is missed and none with
    less than half of it is reported.
    """
    sides = stack(lit(2), lit("sender"), "name_orig", lit("recipient"), "name_dest")
    k = round(2 / min_share)
    max_items_tracked = round(16 / min_share)
    top_k = call_function(
        "approx_top_k", col("account"), lit(k), lit(max_items_tracked)
    )
    return (
        events.select(sides.alias("side", "account"))
        .dropna(subset="account")
        .groupBy("side")
        .agg(top_k.alias("frequent"), F.count("*").alias("side_total"))
        .select(
            "side", inline("frequent").alias("account", "approx_count"), "side_total"
        )
        .filter(col("approx_count") >= col("side_total") * (0.75 * min_share))
    )
