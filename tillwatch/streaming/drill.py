"""Recovery drill: inject a failure between the scorer's writes, restart it, and count the stored rows."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillwatch.model.bundle import Model
from tillwatch.sources.store import Batch, Store, Version
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.runner import WITHOUT_PAUSE
from tillwatch.streaming.scoring import score_stream


class UnreachableTable:
    """A table stub that simulates an outage."""

    MESSAGE = "The recovery drill has cut this table off"

    def read(self) -> DataFrame:
        """Raise ConnectionError."""
        raise ConnectionError(self.MESSAGE)

    def upsert(
        self, df: DataFrame, version: Version = (), batch: Batch | None = None
    ) -> None:
        """Raise ConnectionError without writing."""
        raise ConnectionError(self.MESSAGE)


def count_store_contents(store: Store) -> DataFrame:
    """Return a single row of counts for all tables in the store, scanning each table once."""
    one = lit(1)
    flagged = col("is_flagged").cast("int")
    record_count = col("records_in_batch")
    alert_count = col("alerts_in_batch")
    count_dfs = [
        store.transactions.read().select(
            one.alias("stored_transactions"), flagged.alias("flagged_transactions")
        ),
        store.alerts.read().select(one.alias("stored_alerts")),
        store.quarantine.read().select(one.alias("quarantined_messages")),
        store.metrics.read().select(
            record_count.alias("metric_records"), alert_count.alias("metric_alerts")
        ),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    return combined_df.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in combined_df.columns)
    )


def crash_and_resume(replay: Replay, model: Model, store: Store) -> None:
    """Score a replay with an outage injected into its second batch, or its first if there is only one.

    The failed batch writes only its transactions. The scorer then restarts from the same checkpoint and must
    complete that batch. Raises RuntimeError if there were messages but no crash, since recovery was not tested.
    """
    messages = replay.stream()
    unreachable_table = UnreachableTable()
    failing_store = replace(
        store,
        alerts=unreachable_table,
        metrics=unreachable_table,
        quarantine=unreachable_table,
    )
    if not replay.pending:
        return

    replay.run(
        score_stream(messages, model, store, replay.checkpoint, WITHOUT_PAUSE),
        parts=replay.pending[:-1][:1],
    )
    try:
        replay.run(
            score_stream(
                messages, model, failing_store, replay.checkpoint, WITHOUT_PAUSE
            )
        )
    except StreamingQueryException as error:
        if unreachable_table.MESSAGE not in str(error):
            raise
    else:
        raise RuntimeError("The scorer ran through the outage without crashing")
    replay.run(score_stream(messages, model, store, replay.checkpoint, WITHOUT_PAUSE))
