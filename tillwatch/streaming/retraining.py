"""A streaming scorer that retrains on recent traffic and promotes better models without a restart."""

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import utc_date
from tillwatch.functions.quality import (
    FRAUD,
    LEGIT,
    confusion_counts,
    f2_from_counts,
    is_labelled,
)
from tillwatch.model.bundle import Model, load_model, save_model, score_forest
from tillwatch.model.forest import Forest, ForestSettings
from tillwatch.model.training import tune_threshold
from tillwatch.operators.events import filter_accepted_events
from tillwatch.operators.sampling import TICKET_BITS, filter_legitimate, ticket
from tillwatch.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    PAYMENT_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillwatch.scratch import persisted
from tillwatch.session import run_concurrently
from tillwatch.sources.store import Batch, ParquetTable, Store, TableSpec
from tillwatch.sources.tables import create_single_row_df
from tillwatch.streaming.runner import DEFAULT_TRIGGER, start_foreach_batch
from tillwatch.streaming.scoring import first_batch_id, score_messages, store_batch

log = logging.getLogger(__name__)

TRIALS = TableSpec(
    "model_trials",
    {
        "refit_at": TIMESTAMP,
        "model_version": STRING,
        "trained_on_rows": LONG,
        "anomaly_threshold": DOUBLE,
        "held_out_fraud": LONG,
        "f2_score": DOUBLE,
        "rival_version": STRING,
        "rival_f2_score": DOUBLE,
        "promoted": BOOLEAN,
    },
    ("refit_at",),
)

_MESSAGE_ID_COLUMNS = ("partition_no", "msg_offset")
_EXAMPLES = TableSpec(
    "examples",
    {
        "arrival_date": DATE,
        "arrived_at": TIMESTAMP,
        "partition_no": INT,
        "msg_offset": LONG,
        **PAYMENT_COLUMNS,
        "is_fraud": INT,
        "held_out": BOOLEAN,
    },
    ("arrival_date", *_MESSAGE_ID_COLUMNS),
    "arrival_date",
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Retraining schedule, training window and model promotion criteria.

    Intervals use message arrival time. By default, the model is refitted every ten minutes on the preceding hour.
    """

    every_seconds: int = 600
    window_seconds: int = 3600
    held_out_share: float = 0.3
    min_held_out_fraud: int = 10
    min_f2_gain: float = 0.01
    forest: ForestSettings = ForestSettings()


def _f2_score(examples: DataFrame, model: Model) -> float:
    counts = score_forest(examples, model).agg(
        *confusion_counts("is_fraud", "is_flagged")
    )
    return counts.select(f2_from_counts()).first()[0]


def _extract_labelled_examples(
    scored: DataFrame, policy: RetrainingPolicy
) -> DataFrame:
    split_hash = ticket(["transaction_id"], policy.forest.seed, "hold out")
    derived_cols = {
        "arrival_date": utc_date("arrived_at"),
        "is_fraud": col("is_fraud_label"),
        "held_out": split_hash < int(policy.held_out_share * 2**TICKET_BITS),
    }
    return (
        filter_accepted_events(scored)
        .filter(is_labelled("is_fraud_label"))
        .withColumns(derived_cols)
    )


class RetrainingScorer:
    """Scores like `score_stream`, with periodic retraining. Stores examples, models and `trials` in `folder`.

    Refits run in the background, one at a time. Each challenger is evaluated against the serving model
    on the holdout set and, if promoted, serves from the next batch. Holdout assignment depends only on
    the transaction id, so a held-out payment never leaks into training, even if it is resent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial: Model,
        store: Store,
        policy: RetrainingPolicy = RetrainingPolicy(),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._store = store
        self._policy = policy
        self._family = initial.version
        self._refits = ThreadPoolExecutor(max_workers=1, thread_name_prefix="refit")
        self._refit: Future | None = None
        self._period: int | None = None
        self._examples, self.trials = (
            ParquetTable(spark, folder, spec) for spec in (_EXAMPLES, TRIALS)
        )
        last_promoted = (
            self.trials.read().filter("promoted").orderBy(desc("refit_at")).first()
        )
        self.serving = (
            load_model(spark, folder, last_promoted.model_version)
            if last_promoted
            else initial
        )

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start scoring with the most recently promoted model, falling back to the initial model."""
        first_id = first_batch_id(self._spark, self._store, checkpoint)
        return start_foreach_batch(
            messages, self._score, checkpoint, trigger, first_id=first_id
        )

    def wait_for_refit(self) -> None:
        """Block until the current refit completes, re-raising its exception if it failed."""
        if self._refit:
            self._refit.result()

    def enter_period(self, period: int) -> None:
        """Submit a refit on data from before `period` (numbered from the epoch) if it is new and no refit is running.

        The scorer calls this as arrival times advance. A replay can call it before a period's first message.
        """
        if self._period is None:
            self._period = period
        elif period > self._period and (self._refit is None or self._refit.done()):
            self._period, period_start = period, datetime.fromtimestamp(
                period * self._policy.every_seconds, UTC
            )
            self._refit = self._refits.submit(self._challenge, period_start)
            self._refit.add_done_callback(self._report_failure)

    def _examples_before(self, end: datetime) -> DataFrame:
        start = end - timedelta(seconds=self._policy.window_seconds)
        arrived_at = col("arrived_at")
        # Each example is written once, even if its batch is retried, so no deduplication is needed.
        in_date_range = self._examples.writes().filter(
            col("arrival_date").between(start.date(), end.date())
        )
        return in_date_range.filter((start <= arrived_at) & (arrived_at < end))

    def _score(self, messages: DataFrame, batch: Batch) -> None:
        model = self.serving
        with persisted(score_messages(messages, model)) as scored:
            store_batch(scored, batch, model.threshold, self._store)
            self._examples.upsert(
                _extract_labelled_examples(scored, self._policy), batch=batch
            )
            latest_arrival = scored.agg(F.max(unix_seconds("arrived_at"))).first()[0]
        if latest_arrival is not None:
            self.enter_period(latest_arrival // self._policy.every_seconds)

    @staticmethod
    def _report_failure(future: Future) -> None:
        if future.exception():
            log.error(
                "A refit failed, so the serving model stays",
                exc_info=future.exception(),
            )

    def _challenge(self, refit_at: datetime) -> None:
        # With the fair scheduler, a dedicated pool keeps a refit from blocking the micro-batches.
        self._spark.sparkContext.setLocalProperty("spark.scheduler.pool", "refit")
        champion, policy = self.serving, self._policy
        examples = self._examples_before(refit_at)
        counts = {
            (is_holdout, label): n
            for is_holdout, label, n in examples.groupBy("held_out", "is_fraud")
            .count()
            .collect()
        }
        if counts.get((False, LEGIT), 0) < 2 or not counts.get((False, FRAUD)):
            log.info("Too few labelled payments to refit at %s", refit_at)
            return

        train_df = examples.filter("not held_out")
        holdout_df = examples.filter("held_out")
        forest = Forest.fit(
            filter_legitimate(train_df), _MESSAGE_ID_COLUMNS, policy.forest
        )
        threshold = (
            tune_threshold(train_df.withColumn("anomaly_score", forest.anomaly_score()))
            .first()
            .threshold
        )
        challenger = Model(
            f"{self._family}-refit-{refit_at:%Y%m%dT%H%M%S}",
            forest,
            threshold,
            champion.contamination,
        )

        holdout_fraud_count = counts.get((True, FRAUD), 0)
        evaluations = [
            partial(_f2_score, holdout_df, model) for model in (challenger, champion)
        ]
        challenger_f2, champion_f2 = run_concurrently(self._spark, evaluations)
        promoted = (
            holdout_fraud_count >= policy.min_held_out_fraud
            and challenger_f2 >= champion_f2 + policy.min_f2_gain
        )
        if promoted:
            save_model(challenger, self._folder)
        trial = create_single_row_df(
            self._spark,
            build_schema(**TRIALS.columns),
            refit_at=refit_at,
            model_version=challenger.version,
            trained_on_rows=forest.scaler.n_rows,
            anomaly_threshold=threshold,
            held_out_fraud=holdout_fraud_count,
            f2_score=challenger_f2,
            rival_version=champion.version,
            rival_f2_score=champion_f2,
            promoted=promoted,
        )
        self.trials.upsert(trial)
        # Switch models only after the trial is recorded, so that a restart loads the same model.
        if promoted:
            self.serving = challenger
