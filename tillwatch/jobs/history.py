"""Jobs that read history files: training, publishing, and the end-to-end scoring pipeline."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from tillwatch.functions.quality import is_labelled
from tillwatch.model.bundle import load_model, save_model
from tillwatch.model.training import TrainingSettings, train_model
from tillwatch.operators.events import event_time_at_rate, history_to_events
from tillwatch.operators.history import (
    ACCEPTED,
    LINE_ID_COLUMNS,
    filter_accepted_rows,
    classify_lines,
    reject_unless,
    rejected_lines,
)
from tillwatch.operators.ordering import with_row_number
from tillwatch.scratch import materialize
from tillwatch.session import run_concurrently
from tillwatch.sources.feed import EARLIEST
from tillwatch.sources.history import read_history_lines
from tillwatch.sources.store import Store
from tillwatch.sources.tables import replace_table, write_evaluation
from tillwatch.sources.topic import FolderTopic, Topic
from tillwatch.streaming.runner import AVAILABLE_NOW
from tillwatch.streaming.scoring import score_topic

MODEL_VERSION = "forest"
START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
EVENTS_PER_SECOND = 200.0


class History:
    """History lines, parsed and validated once, then materialized for reuse across jobs."""

    def __init__(self, lines: DataFrame) -> None:
        self.spark = lines.sparkSession
        rejected_text = when(col("status") != ACCEPTED, col("line_text"))
        self._lines = materialize(
            classify_lines(lines).withColumn("line_text", rejected_text), "history"
        )

    @classmethod
    def from_files(cls, spark: SparkSession, path: str) -> "History":
        """Load history from a CSV file, a directory of CSV files or a glob."""
        return cls(read_history_lines(spark, path))

    def scan(self, output_dir: str) -> DataFrame:
        """Return valid lines as typed rows, and write the rest to the rejected_lines table in `output_dir`."""
        replace_table(rejected_lines(self._lines), output_dir, "rejected_lines")
        return filter_accepted_rows(self._lines)

    def _use_valid[T](
        self,
        lines: DataFrame,
        process: Callable[[DataFrame], T],
        output_dir: str,
        rejects_table: str,
    ) -> T:
        """Apply `process` to valid rows while concurrently writing the rest to `rejects_table` in `output_dir`."""
        tasks = [
            lambda: process(filter_accepted_rows(lines)),
            lambda: replace_table(rejected_lines(lines), output_dir, rejects_table),
        ]
        return run_concurrently(self.spark, tasks)[0]

    def train(
        self,
        registry_dir: str,
        version: str = MODEL_VERSION,
        settings: TrainingSettings = TrainingSettings(),
        reports_dir: str | None = None,
    ) -> DataFrame:
        """Train a model, save it to `registry_dir`, and return its evaluation.

        The evaluation is written to `reports_dir`, which defaults to the registry. Invalid and unlabelled
        lines are written to the registry's training_rejects table.
        """
        lines = reject_unless(self._lines, is_labelled("is_fraud"), "unlabelled")
        fit = partial(
            train_model, identity=LINE_ID_COLUMNS, version=version, settings=settings
        )
        model, report = self._use_valid(lines, fit, registry_dir, "training_rejects")
        write_tasks = [
            lambda: write_evaluation(report, reports_dir or registry_dir, version),
            lambda: save_model(model, registry_dir),
        ]
        return run_concurrently(self.spark, write_tasks)[0]

    def publish(
        self,
        topic: Topic,
        output_dir: str,
        start_time: datetime = START_TIME,
        rate: float = EVENTS_PER_SECOND,
    ) -> DataFrame:
        """Publish the rows as events in file order, and return those events.

        Event times begin at `start_time` and advance at `rate` events per second, but publishing is not throttled.
        Invalid lines, and those missing a step or label, are written to the publishing_rejects table in `output_dir`.
        """

        def publish_events(df: DataFrame) -> DataFrame:
            numbered_df = with_row_number(df, "number", LINE_ID_COLUMNS)
            events = history_to_events(
                numbered_df, event_time_at_rate(col("number") - 1, start_time, rate)
            )
            topic.publish(events, in_time_ranges=True)
            return events

        is_complete = (
            isnotnull("step") & isnotnull("is_fraud") & isnotnull("is_flagged_fraud")
        )
        return self._use_valid(
            reject_unless(self._lines, is_complete, "incomplete"),
            publish_events,
            output_dir,
            "publishing_rejects",
        )

    def train_publish_score(
        self,
        output_dir: str,
        version: str = MODEL_VERSION,
        settings: TrainingSettings = TrainingSettings(),
    ) -> DataFrame:
        """Run the end-to-end pipeline in `output_dir`, and return each stored transaction with its prediction.

        The scorer reads only the saved model and the published messages. The store has no labels,
        so they are joined in afterwards.
        """
        topic = FolderTopic(self.spark, f"{output_dir}/topic")
        self.train(output_dir, version, settings)
        events = self.publish(topic, output_dir)

        model = load_model(self.spark, output_dir, version)
        store = Store.open(self.spark, f"{output_dir}/store")
        score_topic(
            topic, model, store, f"{output_dir}/checkpoint", AVAILABLE_NOW, EARLIEST
        ).awaitTermination()

        join_keys = ["transaction_id", "event_time"]
        return (
            store.transactions.read()
            .join(events.select(*join_keys, "is_fraud_label"), join_keys)
            .join(store.alerts.read().select(*join_keys, "severity"), join_keys, "left")
            .select(
                *join_keys,
                "name_orig",
                "amount",
                "is_fraud_label",
                "anomaly_score",
                lit(model.threshold).alias("anomaly_threshold"),
                "is_flagged",
                "severity",
            )
        )
