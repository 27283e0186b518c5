"""CLI commands for batch jobs."""

import json
from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.cli import options
from tillwatch.jobs import dashboards, maintenance
from tillwatch.jobs.history import EVENTS_PER_SECOND, START_TIME, MODEL_VERSION, History
from tillwatch.jobs.promotion import LAST_TUNING_STEP, promote_best_model
from tillwatch.model.bundle import load_models
from tillwatch.operators import reports
from tillwatch.operators.monitoring import TOPIC
from tillwatch.plans.catalog import QUERIES, get_query_parameters
from tillwatch.schemas import TABLES
from tillwatch.sources.store import (
    ALERTS,
    BATCH_METRICS,
    QUARANTINE,
    TRANSACTIONS,
    ParquetTable,
)
from tillwatch.sources.tables import replace_table
from tillwatch.streaming.dashboard import LiveDashboard

_CSV_HELP = "a history CSV file, a folder of them or a glob"
_RESULT_HELP = "a new folder for the whole result; without it, the first rows are shown"


def train(spark: SparkSession, arguments: Namespace) -> None:
    """Train a model on history files, save it in the registry, and print its evaluation."""
    history = History.from_files(spark, arguments.csv)
    report_df = history.train(
        arguments.registry,
        arguments.version,
        options.build_training_settings(arguments),
        arguments.reports,
    )
    print(json.dumps(report_df.first().asDict(recursive=True), indent=2))


def promote(spark: SparkSession, arguments: Namespace) -> None:
    """Retune registered models on history files, and promote the best if it outperforms the deployed --version."""
    history_df = History.from_files(spark, arguments.csv).scan(arguments.reports)
    models = load_models(spark, arguments.registry)
    output_dirs = (arguments.registry, arguments.reports)
    promote_best_model(
        history_df, models, arguments.version, *output_dirs, arguments.last_tuning_step
    ).show()


def publish(spark: SparkSession, arguments: Namespace) -> None:
    """Publish history files to the topic as events, keyed by sender."""
    history = History.from_files(spark, arguments.csv)
    history.publish(
        options.build_topic(spark, arguments),
        arguments.output,
        arguments.start,
        arguments.rate,
    )


def end_to_end(spark: SparkSession, arguments: Namespace) -> None:
    """Train, publish and score in one directory, and write each transaction's prediction there."""
    settings = options.build_training_settings(arguments)
    history = History.from_files(spark, arguments.csv)
    predictions_df = history.train_publish_score(
        arguments.output, arguments.version, settings
    )
    replace_table(predictions_df, arguments.output, "verdicts")


def republish(spark: SparkSession, arguments: Namespace) -> None:
    """Republish archived events that are missing from the store."""
    events_df = spark.read.schema(TABLES["txn_events"]).parquet(arguments.events)
    stored_df = options.build_store(spark, arguments).transactions.read()
    maintenance.republish_missing(
        events_df, stored_df, options.build_topic(spark, arguments)
    )


def rescore(spark: SparkSession, arguments: Namespace) -> None:
    """Rescore a Parquet store with a model, and print how many flags change. Stop the scorer first."""
    model = options.load_model_from_args(spark, arguments)
    transactions, alerts, _ = options.build_table_names(arguments).open(
        spark, arguments.store
    )
    maintenance.rescore(transactions, alerts, model, arguments.day).groupBy(
        "flag_change"
    ).count().show()


def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact a Parquet store by dropping superseded rows and merging small files. Stop the scorer first."""
    for spec in (*options.build_table_names(arguments).specs(), QUARANTINE):
        ParquetTable(spark, arguments.store, spec).compact(arguments.day)


def archive(spark: SparkSession, arguments: Namespace) -> None:
    """Archive old date partitions of a Parquet store, except records pending review. Stop the scorer first."""
    maintenance.archive_old_days(
        spark,
        arguments.store,
        arguments.to,
        arguments.cutoff,
        options.build_table_names(arguments),
    )


def export(spark: SparkSession, arguments: Namespace) -> None:
    """Export a Parquet store's current rows to a data directory for the built-in queries."""
    maintenance.export_store(
        spark, arguments.store, arguments.data, options.build_table_names(arguments)
    )


def lookup(spark: SparkSession, arguments: Namespace) -> None:
    """Show one day's alerts or, with --account, that account's transactions for the day, newest first."""
    store = options.build_store(spark, arguments)
    if arguments.account is None:
        _write_or_show(
            reports.get_alerts_for_day(store.alerts.read(), arguments.day), arguments
        )
    else:
        _write_or_show(
            reports.get_account_activity(
                store.transactions.read(), arguments.day, arguments.account
            ),
            arguments,
        )


def count_accounts(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild per-sender transaction and fraud counts from the store."""
    transactions_df = options.build_store(spark, arguments).transactions.read()
    maintenance.rebuild_txn_counts(transactions_df, arguments.output)
    maintenance.rebuild_fraud_counts(transactions_df, arguments.output)


def store_dashboard(spark: SparkSession, arguments: Namespace) -> None:
    """Refresh the alert volume, batch latency and velocity panels, and print the most recent days."""
    store = options.build_store(spark, arguments)
    tables_by_date_col = {
        TRANSACTIONS.day: store.transactions,
        ALERTS.day: store.alerts,
        BATCH_METRICS.day: store.metrics,
    }
    table_dfs = [table.read() for table in tables_by_date_col.values()]
    if arguments.since:
        table_dfs = [
            df.filter(df[date_col] >= arguments.since)
            for df, date_col in zip(table_dfs, tables_by_date_col)
        ]
    dashboards.refresh_store_dashboard(*table_dfs, arguments.output).orderBy(
        "report_date", ascending=False
    ).show()


def broker_dashboard(spark: SparkSession, arguments: Namespace) -> None:
    """Refresh the five broker panels from monitoring samples."""
    samples_df = spark.read.schema(TABLES["metric_samples"]).parquet(arguments.samples)
    dashboards.refresh_broker_dashboard(samples_df, arguments.output, arguments.topic)


def show_dashboard(spark: SparkSession, arguments: Namespace) -> None:
    """Print a live dashboard's current metrics, ledger and alert feed."""
    dashboard = LiveDashboard(spark, arguments.folder)
    dashboard.snapshot().drop("ledger_ids", "alert_ids").show(
        truncate=False, vertical=True
    )
    dashboard.ledger().show(reports.LEDGER_ROWS, truncate=False)
    dashboard.alert_feed().show(reports.ALERT_FEED_ROWS, truncate=False)


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a built-in query against a data directory."""
    defaults = get_query_parameters(arguments.name)
    if unknown := dict(arguments.set).keys() - defaults:
        raise ValueError(
            f"{arguments.name} takes the parameters {list(defaults)}, not {sorted(unknown)}"
        )
    parameters = {
        name: options.cast_like_default(defaults[name], text)
        for name, text in arguments.set
    }
    _write_or_show(
        QUERIES[arguments.name](spark, arguments.data, **parameters), arguments
    )


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(truncate=False)


def _add_history_commands(subparsers) -> None:
    parser = options.add_command(subparsers, train)
    parser.add_argument("--csv", required=True, help=_CSV_HELP)
    parser.add_argument(
        "--reports", help="the folder for the evaluation, if not the registry"
    )
    options.add_model_options(parser)
    options.add_training_options(parser)

    parser = options.add_command(subparsers, promote)
    parser.add_argument("--csv", required=True, help=_CSV_HELP)
    parser.add_argument(
        "--reports", required=True, help="the folder for the evaluations"
    )
    parser.add_argument(
        "--last-tuning-step",
        type=int,
        default=LAST_TUNING_STEP,
        help="later payments are the test",
    )
    options.add_model_options(parser)

    parser = options.add_command(subparsers, publish)
    parser.add_argument("--csv", required=True, help=_CSV_HELP)
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the lines that cannot become events",
    )
    parser.add_argument(
        "--start",
        type=options.instant,
        default=START_TIME,
        help="the time of the first event",
    )
    parser.add_argument(
        "--rate",
        type=float,
        default=EVENTS_PER_SECOND,
        help="events per second of event time",
    )
    options.add_topic_options(parser)

    parser = options.add_command(subparsers, end_to_end)
    parser.add_argument("--csv", required=True, help=_CSV_HELP)
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the model, topic, store and verdicts",
    )
    parser.add_argument("--version", default=MODEL_VERSION, help="the model's name")
    options.add_training_options(parser)


def _add_store_day_options(parser: ArgumentParser) -> None:
    options.add_store_folder_options(parser)
    parser.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        default=[],
        help="a day; without any, all",
    )


def _add_store_commands(subparsers) -> None:
    parser = options.add_command(subparsers, republish)
    parser.add_argument("--events", required=True, help="the event archive, in Parquet")
    options.add_store_options(parser)
    options.add_topic_options(parser)

    parser = options.add_command(subparsers, rescore)
    _add_store_day_options(parser)
    options.add_model_options(parser)

    _add_store_day_options(options.add_command(subparsers, compact))

    parser = options.add_command(subparsers, archive)
    options.add_store_folder_options(parser)
    parser.add_argument("--to", required=True, help="the folder of the archive")
    parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        required=True,
        help="the first day that stays",
    )

    parser = options.add_command(subparsers, export)
    options.add_store_folder_options(parser)
    parser.add_argument(
        "--data", required=True, help="a data folder that has no write logs yet"
    )

    parser = options.add_command(subparsers, lookup)
    parser.add_argument(
        "--day", type=date.fromisoformat, required=True, help="the UTC day"
    )
    parser.add_argument("--account", help="the sender")
    parser.add_argument("--output", help=_RESULT_HELP)
    options.add_store_options(parser)

    parser = options.add_command(subparsers, count_accounts)
    parser.add_argument(
        "--output", required=True, help="the folder whose tables are refreshed"
    )
    options.add_store_options(parser)

    parser = options.add_command(subparsers, store_dashboard)
    parser.add_argument(
        "--output", required=True, help="the folder whose tables are refreshed"
    )
    parser.add_argument(
        "--since", type=date.fromisoformat, help="the first day to read and show"
    )
    options.add_store_options(parser)


def add_commands(subparsers) -> None:
    """Register the batch subcommands."""
    _add_history_commands(subparsers)
    _add_store_commands(subparsers)

    parser = options.add_command(subparsers, broker_dashboard)
    parser.add_argument(
        "--samples", required=True, help="the monitoring samples, in Parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder whose table is refreshed"
    )
    parser.add_argument("--topic", default=TOPIC, help="the topic to show")

    parser = options.add_command(subparsers, show_dashboard)
    parser.add_argument("--folder", required=True, help="the output of live-dashboard")

    parser = options.add_command(subparsers, query)
    parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("--data", required=True, help="the folder of the tables")
    options.add_key_value_option(
        parser, "--set", "a parameter of the query, such as version=first"
    )
    parser.add_argument("--output", help=_RESULT_HELP)
