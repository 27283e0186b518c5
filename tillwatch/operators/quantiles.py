"""Quantiles: exact ones that never send a whole group to one task, and approximate ones from a sketch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from tillwatch.functions.columns import is_finite
from tillwatch.operators.ordering import (
    RANGE_COLUMNS,
    with_cumulative_aggregates,
    sort_into_ranges,
    total,
)

# Accuracy for percentile_approx: the rank error is the number of scores divided by this value.
THRESHOLD_ACCURACY = 20_000


def rank_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct finite values of each `by` group, with their positions in sort order.

    Each `value` has its frequency (`copies`), cumulative count (`last_position`) and group total (`n_values`).
    """
    histogram = (
        df.filter(is_finite(column))
        .groupBy(*by, col(column).alias("value"))
        .agg(count("*").alias("copies"))
    )
    frequency_sum = total("copies")
    sorted_df = sort_into_ranges(histogram, ["value"], within=by)
    return with_cumulative_aggregates(
        sorted_df,
        running={"last_position": frequency_sum},
        whole={"n_values": frequency_sum},
    ).drop(*RANGE_COLUMNS)


def value_at(position: Column) -> Column:
    """Return an aggregate over `rank_values` output for the value at a 1-based integer position."""
    return F.min(when(col("last_position") >= position, col("value")))


def exact_percentile(percent: int) -> Column:
    """Return an aggregate over `rank_values` output that interpolates at position percent / 100 * (n + 1).

    The position must not exceed the number of values.
    """
    position_hundredths = percent * (col("n_values") + 1)
    lower, upper = (
        value_at(call_function("div", position_hundredths + offset, lit(100)))
        for offset in (0, 99)
    )
    return lower + (upper - lower) * (F.max(position_hundredths % 100) / 100)


def estimate_contamination_thresholds(
    transactions: DataFrame, contamination: float
) -> DataFrame:
    """Estimate, per model version, the anomaly score exceeded by a `contamination` fraction of rows."""
    scored = transactions.filter(
        is_finite("anomaly_score") & isnotnull("model_version")
    )
    return scored.groupBy("model_version").agg(
        count("*").alias("n_scores"),
        percentile_approx("anomaly_score", 1 - contamination, THRESHOLD_ACCURACY).alias(
            "threshold"
        ),
    )
