"""CLI commands for streaming jobs, which consume the topic until stopped."""

import signal
import threading
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.cli import options
from tillwatch.operators.events import messages_to_events
from tillwatch.sources.feed import LATEST, STARTING_POSITIONS
from tillwatch.sources.store import FRAUD_COUNTS, TXN_COUNTS, ParquetTable
from tillwatch.streaming import aggregates
from tillwatch.streaming.baselines import AccountBaselines
from tillwatch.streaming.dashboard import LiveDashboard
from tillwatch.streaming.resends import EventDeduplicator
from tillwatch.streaming.retraining import RetrainingScorer
from tillwatch.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER, run_until
from tillwatch.streaming.scoring import score_accepted, score_topic

# Use fair scheduling because retraining shares executors with the scorer.
STREAM_SETTINGS = {"spark.scheduler.mode": "FAIR"}


def _read_message_stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return options.build_topic(spark, arguments).read_stream(
        arguments.starting, arguments.checkpoint
    )


def _await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate. On SIGINT or SIGTERM, stop after the current micro-batch finishes."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        run_until(query, stop_event)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def score(spark: SparkSession, arguments: Namespace) -> None:
    """Score the topic's events with a saved model, writing to the transactions, alerts and metrics tables."""
    model = options.load_model_from_args(spark, arguments)
    store = options.build_store(spark, arguments)
    if arguments.retrain_in:
        scorer = RetrainingScorer(spark, arguments.retrain_in, model, store)
        _await_termination(
            scorer.start(
                _read_message_stream(spark, arguments),
                arguments.checkpoint,
                arguments.trigger,
            )
        )
        scorer.wait_for_refit()
    else:
        topic = options.build_topic(spark, arguments)
        _await_termination(
            score_topic(
                topic,
                model,
                store,
                arguments.checkpoint,
                arguments.trigger,
                arguments.starting,
            )
        )


def live_dashboard(spark: SparkSession, arguments: Namespace) -> None:
    """Apply rule-based scoring, and publish totals, ledger, alert feed and velocity after each micro-batch."""
    events_df = messages_to_events(_read_message_stream(spark, arguments))
    _await_termination(
        LiveDashboard(spark, arguments.output).start(
            events_df, arguments.checkpoint, arguments.trigger
        )
    )


def live_counters(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain running transaction and fraud counts per sender."""
    scored_df = score_accepted(
        _read_message_stream(spark, arguments),
        options.load_model_from_args(spark, arguments),
    )
    tables = (
        ParquetTable(spark, arguments.output, spec)
        for spec in (TXN_COUNTS, FRAUD_COUNTS)
    )
    _await_termination(
        aggregates.stream_account_counts(
            scored_df, *tables, arguments.checkpoint, arguments.trigger
        )
    )


def live_quality(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain a model's hourly confusion counts from the topic's labelled events."""
    scored_df = score_accepted(
        _read_message_stream(spark, arguments),
        options.load_model_from_args(spark, arguments),
    )
    table = ParquetTable(spark, arguments.output, aggregates.DETECTION_QUALITY)
    _await_termination(
        aggregates.stream_detection_quality(
            scored_df, table, arguments.checkpoint, arguments.trigger
        )
    )


def live_velocity(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain event counts per two-second tumbling window."""
    events_df = messages_to_events(_read_message_stream(spark, arguments))
    stream_args = (arguments.checkpoint, arguments.trigger)
    if arguments.lateness:
        path = f"{arguments.output}/closed_buckets"
        _await_termination(
            aggregates.stream_final_velocity(
                events_df, path, *stream_args, lateness=arguments.lateness
            )
        )
    else:
        _await_termination(
            aggregates.stream_velocity(
                events_df,
                ParquetTable(spark, arguments.output, aggregates.VELOCITY),
                *stream_args,
            )
        )


def live_baselines(spark: SparkSession, arguments: Namespace) -> None:
    """Compare each payment's amount with its sender's historical baseline."""
    events_df = messages_to_events(_read_message_stream(spark, arguments))
    _await_termination(
        AccountBaselines(spark, arguments.output).start(
            events_df, arguments.checkpoint, arguments.trigger
        )
    )


def live_hot_accounts(spark: SparkSession, arguments: Namespace) -> None:
    """Publish the most active senders and recipients after each micro-batch."""
    events_df = messages_to_events(_read_message_stream(spark, arguments))
    query, _ = aggregates.stream_hot_accounts(
        events_df, arguments.output, arguments.checkpoint, arguments.trigger
    )
    _await_termination(query)


def live_events(spark: SparkSession, arguments: Namespace) -> None:
    """Append the topic's events to a table, dropping duplicates resent within ten minutes."""
    events_df = messages_to_events(_read_message_stream(spark, arguments))
    _await_termination(
        EventDeduplicator(spark, arguments.output).start(
            events_df, arguments.checkpoint, arguments.trigger
        )
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    options.add_topic_options(parser)
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="the job's own folder for its progress, on shared storage",
    )
    parser.add_argument(
        "--trigger",
        default=DEFAULT_TRIGGER,
        help=f"an interval, or {AVAILABLE_NOW} to run once",
    )
    parser.add_argument(
        "--starting",
        choices=STARTING_POSITIONS,
        default=LATEST,
        help="where a new checkpoint starts",
    )
    parser.set_defaults(settings=STREAM_SETTINGS)


def add_commands(subparsers) -> None:
    """Register the streaming subcommands."""
    parser = options.add_command(subparsers, score)
    _add_stream_options(parser)
    options.add_model_options(parser)
    options.add_store_options(parser)
    parser.add_argument(
        "--retrain-in",
        metavar="FOLDER",
        help="refit on recent traffic, keeping the models here",
    )

    live_handlers = (
        live_dashboard,
        live_counters,
        live_quality,
        live_velocity,
        live_baselines,
        live_hot_accounts,
        live_events,
    )
    for handler in live_handlers:
        parser = options.add_command(subparsers, handler)
        _add_stream_options(parser)
        parser.add_argument(
            "--output",
            required=True,
            help="the folder in which the job keeps its tables",
        )
        if handler in (live_counters, live_quality):
            options.add_model_options(parser)
        if handler is live_velocity:
            parser.add_argument(
                "--lateness",
                help="close each bucket this long after its end, such as '10 minutes'",
            )
