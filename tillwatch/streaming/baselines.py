"""Score each payment amount against its account's running mean and standard deviation.

A stateful map would send all of a hot account's payments to one task. To avoid that skew, baselines
are cumulative sums over sorted range partitions, and each account's state is stored as one table row.
In the next batch, that row sorts before the account's payments and seeds the cumulative sums.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, coalesce, col, isnotnull, lit, sqrt
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import utc_date
from tillwatch.functions.columns import is_finite
from tillwatch.operators.accounts import z_score
from tillwatch.operators.ordering import (
    MergeableAggregate,
    with_cumulative_aggregates,
    max_aggregate,
    min_aggregate,
    sort_into_ranges,
    total,
)
from tillwatch.schemas import DATE, DOUBLE, LONG, STRING
from tillwatch.scratch import checkpoint, persisted
from tillwatch.session import run_concurrently
from tillwatch.sources.store import ACCOUNT_BUCKETS, Batch, ParquetTable, TableSpec
from tillwatch.streaming.runner import (
    DEFAULT_TRIGGER,
    bind_output_to_checkpoint,
    compact_when_due,
    start_foreach_batch,
)

# `squares` is the sum of squared deviations from the mean (M2).
MOMENTS = TableSpec(
    "account_moments",
    {
        "name_orig": STRING,
        "n": LONG,
        "total": DOUBLE,
        "squares": DOUBLE,
        "low": DOUBLE,
        "high": DOUBLE,
    },
    ("name_orig",),
)
DEVIATIONS = TableSpec(
    "amount_deviations",
    {
        "arrival_date": DATE,
        "arrival_id": LONG,
        "name_orig": STRING,
        "amount": DOUBLE,
        "prior_count": LONG,
        "baseline_mean": DOUBLE,
        "z_score": DOUBLE,
    },
    ("arrival_id", "arrival_date"),
    "arrival_date",
)


def _moment_aggregations() -> dict[str, MergeableAggregate]:
    return {
        "n": total("n"),
        "total": total("total"),
        "low": min_aggregate("low"),
        "high": max_aggregate("high"),
    }


def _with_prior_moments(payments: DataFrame, moments: DataFrame) -> DataFrame:
    """Union payments with stored account moments, sort them, and add the moments preceding each row.

    `squares` becomes the row's contribution to its account's M2, using Chan's parallel variance update.
    The terms are non-negative, so summing them avoids the precision loss of using squared amounts.
    """
    amount = col("amount")
    payment_moments = {
        "n": lit(1),
        "total": amount,
        "squares": lit(0.0),
        "low": amount,
        "high": amount,
    }
    combined_df = payments.withColumns(payment_moments).unionByName(
        moments, allowMissingColumns=True
    )
    sorted_df = sort_into_ranges(
        combined_df, [asc_nulls_first("arrived_at"), "arrival_id"], within=["name_orig"]
    )

    n, prior_n = col("n"), col("prior_n")
    mean_delta = col("total") / n - col("prior_total") / prior_n
    m2_correction = coalesce(
        mean_delta * mean_delta * prior_n * n / (prior_n + n), lit(0.0)
    )
    prior_aggs = {f"prior_{name}": agg for name, agg in _moment_aggregations().items()}
    return checkpoint(
        with_cumulative_aggregates(sorted_df, prior=prior_aggs).withColumn(
            "squares", col("squares") + m2_correction
        )
    )


def _compute_deviations(df: DataFrame) -> DataFrame:
    prior_n = col("prior_n")
    mean = col("prior_total") / prior_n
    stddev = sqrt(col("prior_squares") / prior_n)
    return (
        with_cumulative_aggregates(df, prior={"prior_squares": total("squares")})
        .dropna(subset="arrival_id")
        .withColumns(
            {
                "arrival_date": utc_date("arrived_at"),
                "prior_count": coalesce(prior_n, lit(0)),
                "baseline_mean": mean,
                "z_score": z_score(
                    col("amount"), mean, stddev, col("prior_low") < col("prior_high")
                ),
            }
        )
    )


def _compute_updated_moments(df: DataFrame) -> DataFrame:
    aggs = {**_moment_aggregations(), "squares": total("squares")}
    return df.groupBy("name_orig").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )


class AccountBaselines:
    """Per-account baselines stored in `folder`. The `deviations` table receives one row per payment.

    Each batch scans only the buckets that its senders hash to, so increasing `buckets` reduces the data read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = ACCOUNT_BUCKETS
    ) -> None:
        self.deviations = ParquetTable(spark, folder, DEVIATIONS)
        self._moments = ParquetTable(spark, folder, replace(MOMENTS, buckets=buckets))

    def start(
        self, events: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the streaming query. Micro-batches must be in arrival order."""
        bind_output_to_checkpoint(events.sparkSession, self._moments.path, checkpoint)
        payments = events.filter(isnotnull("name_orig") & is_finite("amount"))
        return start_foreach_batch(
            payments.select("arrival_id", "arrived_at", "name_orig", "amount"),
            self._fold,
            checkpoint,
            trigger,
        )

    def _fold(self, payments: DataFrame, batch: Batch) -> None:
        compact_when_due(self._moments, batch)
        with persisted(payments):
            senders = payments.select("name_orig").distinct()
            stored_moments = self._moments.winners(
                self._moments.writes_before(batch, senders)
            )
            running_moments = _with_prior_moments(
                payments, stored_moments.select(*MOMENTS.columns)
            )
        write_jobs = [
            lambda: self.deviations.upsert(
                _compute_deviations(running_moments), batch=batch
            ),
            lambda: self._moments.upsert(
                _compute_updated_moments(running_moments), [lit(batch.id)], batch
            ),
        ]
        run_concurrently(payments.sparkSession, write_jobs)
