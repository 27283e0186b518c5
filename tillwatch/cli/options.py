"""Shared CLI options and helpers that build objects from the parsed arguments."""

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tillwatch.jobs.history import MODEL_VERSION
from tillwatch.model.bundle import Model, load_model
from tillwatch.model.forest import ForestSettings
from tillwatch.model.training import TrainingSettings
from tillwatch.operators.monitoring import TOPIC
from tillwatch.sources.store import Store, TableNames
from tillwatch.sources.topic import PARTITIONS, FolderTopic, KafkaTopic, Topic


def key_value(text: str) -> tuple[str, str]:
    """Parse KEY=VALUE into a (key, value) tuple."""
    key, value = text.split("=", 1)
    return key, value


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def cast_like_default(default: object, text: str) -> object:
    """Parse `text` into the same type as `default`."""
    parse = {datetime: instant, date: date.fromisoformat}.get(
        type(default), type(default)
    )
    return parse(text)


def add_command(
    subparsers, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand named after `handler`, using its docstring as the help text."""
    name = handler.__name__.replace("_", "-")
    summary = handler.__doc__
    parser = subparsers.add_parser(
        name,
        help=summary,
        description=summary,
        formatter_class=ArgumentDefaultsHelpFormatter,
    )
    parser.set_defaults(run=handler)
    return parser


def add_key_value_option(parser: ArgumentParser, name: str, help: str) -> None:
    """Add a repeatable KEY=VALUE option."""
    parser.add_argument(
        name,
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help,
    )


def add_topic_options(parser: ArgumentParser) -> None:
    """Add the options used by `build_topic`."""
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="the bootstrap servers of the topic's cluster",
    )
    backend_group.add_argument(
        "--topic-folder", help="a folder that stands in for the topic"
    )
    parser.add_argument("--topic", default=TOPIC, help="the topic's name on Kafka")
    parser.add_argument(
        "--partitions",
        type=int,
        default=PARTITIONS,
        help="the topic's number of partitions",
    )
    add_key_value_option(
        parser,
        "--topic-option",
        "an option of the source or sink, such as maxOffsetsPerTrigger",
    )


def build_topic(spark: SparkSession, arguments: Namespace) -> Topic:
    """Build a Kafka or file-backed topic from the parsed arguments."""
    options = dict(arguments.topic_option)
    if arguments.kafka:
        return KafkaTopic(
            spark, arguments.kafka, arguments.topic, arguments.partitions, options
        )
    return FolderTopic(spark, arguments.topic_folder, arguments.partitions, options)


def add_store_folder_options(parser: ArgumentParser) -> None:
    """Add the store directory option and the options used by `build_table_names`."""
    parser.add_argument(
        "--store", required=True, help="the folder of the store's tables"
    )
    for table, default_name in vars(TableNames()).items():
        parser.add_argument(
            f"--{table}-table",
            default=default_name,
            help=f"the name of the {table} table",
        )


def build_table_names(arguments: Namespace) -> TableNames:
    """Build the store's table names from the parsed arguments."""
    return TableNames(
        arguments.transactions_table, arguments.alerts_table, arguments.metrics_table
    )


def add_store_options(parser: ArgumentParser) -> None:
    """Add the options used by `build_store`."""
    add_store_folder_options(parser)
    parser.add_argument(
        "--connector",
        metavar="FORMAT",
        help="keep the tables in a database, through this data source",
    )
    parser.add_argument(
        "--table-option",
        default="table",
        help="the connector's option that names a table",
    )
    add_key_value_option(
        parser, "--connector-option", "an option of the connector, such as keyspace"
    )


def build_store(spark: SparkSession, arguments: Namespace) -> Store:
    """Build a Parquet or database-backed store from the parsed arguments."""
    table_names = build_table_names(arguments)
    options = dict(arguments.connector_option)
    if not arguments.connector:
        return Store.open(spark, arguments.store, table_names)
    return Store.connect(
        spark,
        arguments.store,
        arguments.connector,
        options,
        arguments.table_option,
        table_names,
    )


def add_model_options(parser: ArgumentParser) -> None:
    """Add the options used by `load_model_from_args`."""
    parser.add_argument(
        "--registry", required=True, help="the folder that keeps the models"
    )
    parser.add_argument(
        "--version", default=MODEL_VERSION, help="the model's name in the registry"
    )


def load_model_from_args(spark: SparkSession, arguments: Namespace) -> Model:
    """Load the requested model version from the registry."""
    return load_model(spark, arguments.registry, arguments.version)


def add_training_options(parser: ArgumentParser) -> None:
    """Add the options used by `build_training_settings`."""
    defaults = TrainingSettings()
    parser.add_argument(
        "--sample-fraction",
        type=float,
        default=defaults.sample_fraction,
        help="the share of rows to use",
    )
    parser.add_argument(
        "--test-size",
        type=float,
        default=defaults.test_size,
        help="the share of those to hold out",
    )
    parser.add_argument(
        "--trees", type=int, default=defaults.forest.n_trees, help="the number of trees"
    )
    parser.add_argument(
        "--contamination",
        type=float,
        default=defaults.contamination,
        help="the expected share of fraud",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=defaults.forest.seed,
        help="decides the sample, split and trees",
    )


def build_training_settings(arguments: Namespace) -> TrainingSettings:
    """Build the training settings from the parsed arguments."""
    forest_settings = ForestSettings(n_trees=arguments.trees, seed=arguments.seed)
    return TrainingSettings(
        forest_settings,
        arguments.sample_fraction,
        arguments.test_size,
        arguments.contamination,
    )
