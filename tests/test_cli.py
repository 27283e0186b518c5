"""Integration tests for the CLI commands, run in typical workflow order."""

import json
from collections import defaultdict

import pytest

from tests.support import collect_column, only, read_stored_rows
from tillwatch import cli
from tillwatch.plans.catalog import QUERIES
from tillwatch.sources.store import TXN_COUNTS, ParquetTable, Store
from tillwatch.sources.tables import table_path
from tillwatch.sources.topic import FolderTopic
from tillwatch.streaming import aggregates
from tillwatch.streaming.baselines import AccountBaselines
from tillwatch.streaming.dashboard import LiveDashboard
from tillwatch.streaming.resends import EventDeduplicator


@pytest.fixture(scope="module")
def home(tmp_path_factory, small):
    """Create a working directory that initially contains only the history CSV files."""
    home_dir = tmp_path_factory.mktemp("home")
    lines_by_file = defaultdict(dict)
    for row in read_stored_rows(small, "history_csv"):
        lines_by_file[row["file_id"]][row["line_no"]] = row["line_text"]
    (home_dir / "history").mkdir()
    for file_id, lines in lines_by_file.items():
        (home_dir / f"history/{file_id}.csv").write_text(
            "\n".join(lines[line_no] for line_no in sorted(lines)), encoding="utf-8"
        )
    return home_dir


@pytest.fixture(scope="module")
def run(spark, home):
    """Yield a CLI runner that uses the test Spark session and expands `~` to the `home` fixture."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda name, settings: spark)
        yield lambda command_line: cli.main(
            [arg.replace("~", str(home)) for arg in command_line.split()]
        )


@pytest.fixture(scope="module")
def follow(run):
    """Train a model, publish events and return a function that runs a streaming command over all of them."""
    assert (
        run("train --csv ~/history --registry ~/models --trees 10 --test-size 0.3") == 0
    )
    assert (
        run(
            "publish --csv ~/history --topic-folder ~/topic --output ~/out --start 2024-05-01 --rate 50"
        )
        == 0
    )

    def run_streaming_command(command, extra_args=""):
        source_args = (
            "--topic-folder ~/topic --starting earliest --trigger available-now"
        )
        assert (
            run(
                f"{command} {source_args} --checkpoint ~/checkpoints/{command} {extra_args}"
            )
            == 0
        )

    return run_streaming_command


@pytest.fixture(scope="module")
def store(spark, home, follow):
    follow("score", "--registry ~/models --store ~/store")
    return Store.open(spark, str(home / "store"))


@pytest.fixture(scope="module")
def n_stored(store):
    return store.transactions.read().count()


def test_every_published_event_is_stored_or_quarantined(spark, home, store, n_stored):
    assert (
        n_stored + store.quarantine.read().count()
        == FolderTopic(spark, str(home / "topic")).read().count()
        > 200
    )
    assert 0 < store.alerts.read().count() < n_stored
    assert (home / "store/transactions/txn_date=2024-05-01").is_dir()


def test_train_prints_evaluation_report(run, capsys):
    assert (
        run(
            "train --csv ~/history/*.csv --registry ~/models --version next --trees 5 --sample-fraction 0.9"
        )
        == 0
    )
    assert 0 < json.loads(capsys.readouterr().out)["anomaly_threshold"] <= 1


def test_evaluation_report_directory_is_configurable(home, run):
    assert (
        run("train --csv ~/history --registry ~/apart --reports ~/reports --trees 2")
        == 0
    )
    assert list((home / "reports").rglob("part-*.json")) and not list(
        (home / "apart").rglob("*.json")
    )
    assert run("promote --csv ~/history --registry ~/apart --reports ~/contest") == 0
    assert list((home / "contest").rglob("part-*.json"))


def test_table_names_are_configurable(home, run, follow):
    source_args = "--topic-folder ~/topic --starting earliest --trigger available-now --checkpoint ~/checkpoints/named"
    assert (
        run(
            f"score {source_args} --registry ~/models --store ~/named --metrics-table runs --alerts-table alarms"
        )
        == 0
    )
    assert {path.name for path in (home / "named").iterdir()} == {
        "transactions",
        "alarms",
        "runs",
        "quarantine",
    }
    assert (
        run(
            "archive --store ~/named --metrics-table runs --alerts-table alarms --to ~/old --cutoff 2025-01-01"
        )
        == 0
    )
    assert (home / "old/runs/metric_date=2024-05-01").is_dir()


def test_scored_records_can_be_looked_up_and_audited(spark, home, run, store, capsys):
    assert run("lookup --store ~/store --day 2024-05-01 --account C700100200") == 0
    assert "C700100200" in capsys.readouterr().out
    assert run("lookup --store ~/store --day 2024-05-01 --output ~/alerts") == 0
    assert (
        spark.read.parquet(str(home / "alerts")).count() == store.alerts.read().count()
    )

    assert run("export --store ~/store --data ~/data") == 0
    assert run("export --store ~/store --data ~/data") == 1
    assert QUERIES["sink_reconciliation"](spark, str(home / "data")).isEmpty()
    assert QUERIES["latest_transactions"](spark, str(home / "data")).count() == 60


def test_store_supports_reporting_rescoring_and_compaction(
    spark, home, run, store, n_stored
):
    assert run("store-dashboard --store ~/store --output ~/out --since 2024-05-02") == 0
    assert spark.read.parquet(
        table_path(home / "out", "transactions_per_minute")
    ).isEmpty()
    for command in (
        "store-dashboard --output ~/out",
        "count-accounts --output ~/out",
        "rescore --registry ~/models",
    ):
        assert run(f"{command} --store ~/store") == 0
    assert run("compact --store ~/store --day 2024-05-01") == 0
    assert store.transactions.writes().count() == n_stored
    for name in ("transactions_per_minute", "account_txn_counts"):
        assert (
            sum(
                collect_column(
                    spark.read.parquet(table_path(home / "out", name)), "txn_count"
                )
            )
            == n_stored
        )


def test_streaming_metrics_match_store(spark, home, run, follow, n_stored, capsys):
    for command in (
        "live-dashboard",
        "live-velocity",
        "live-baselines",
        "live-hot-accounts",
        "live-events",
    ):
        follow(command, "--output ~/live")
    for command in ("live-counters", "live-quality"):
        follow(command, "--output ~/live --registry ~/models")

    live_dir = str(home / "live")
    assert only(LiveDashboard(spark, live_dir).snapshot())["total_scored"] == n_stored
    assert run("show-dashboard --folder ~/live") == 0
    assert "FLAGGED" in capsys.readouterr().out
    for spec in (aggregates.VELOCITY, TXN_COUNTS):
        assert (
            sum(collect_column(ParquetTable(spark, live_dir, spec).read(), "txn_count"))
            == n_stored
        )
    assert (
        only(ParquetTable(spark, live_dir, aggregates.DETECTION_QUALITY).read())["tp"]
        > 0
    )
    assert 0 < AccountBaselines(spark, live_dir).deviations.read().count() <= n_stored
    assert EventDeduplicator(spark, live_dir).passed().count() == n_stored


def test_end_to_end(spark, home, run, n_stored):
    assert run("end-to-end --csv ~/history --output ~/system --trees 5") == 0
    assert (
        spark.read.parquet(table_path(home / "system", "verdicts")).count() == n_stored
    )


def test_query_accepts_only_declared_parameters(spark, home, run, small, capsys):
    assert (
        run(f"query route_alerts --data {small} --set threshold=0.7 --output ~/routed")
        == 0
    )
    assert (
        min(collect_column(spark.read.parquet(str(home / "routed")), "anomaly_score"))
        >= 0.7
    )
    assert run(f"query route_alerts --data {small} --set day=2024-03-01") == 1
    assert "takes the parameters ['threshold']" in capsys.readouterr().err


def test_broker_dashboard_and_republish_read_archived_data(
    spark, home, run, store, small
):
    assert (
        run(
            f"broker-dashboard --samples {table_path(small, 'metric_samples')} --output ~/out"
        )
        == 0
    )
    assert (
        len(
            set(
                collect_column(
                    spark.read.parquet(table_path(home / "out", "broker_panels")),
                    "panel",
                )
            )
        )
        == 5
    )
    assert (
        run(
            f"republish --events {table_path(small, 'txn_events')} --store ~/store --topic-folder ~/repairs"
        )
        == 0
    )
    assert not FolderTopic(spark, str(home / "repairs")).read().isEmpty()


def test_missing_input_prints_one_line_error(run, capsys):
    assert run("publish --csv ~/absent.csv --topic-folder ~/topic --output ~/out") == 1
    assert capsys.readouterr().err.startswith(
        "tillwatch publish: There are no history files at"
    )
