"""Tests for keyed tables: version precedence and idempotent writes."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    ACCOUNT_DRAIN_PAYMENT,
    NOON,
    collect_column,
    list_data_files,
    get_query_plan,
    table,
)
from tillwatch.jobs.dashboards import refresh_broker_dashboard, refresh_store_dashboard
from tillwatch.jobs.maintenance import (
    archive_old_days,
    load_write_log,
    quarantine_messages,
    rebuild_txn_counts,
    rescore,
)
from tillwatch.plans.inputs import stored_alerts, stored_batches, stored_transactions
from tillwatch.schemas import DATE, LONG, STRING, build_schema
from tillwatch.sources import snapshots
from tillwatch.sources.store import (
    ALERTS,
    TRANSACTIONS,
    Batch,
    ConnectorTable,
    ParquetTable,
    Store,
    TableNames,
    TableSpec,
)
from tillwatch.sources.tables import create_small_df, read_table

NOTES_SPEC = TableSpec(
    "notes", {"day": DATE, "name": STRING, "note": STRING}, ("day", "name"), "day"
)
MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)


def load(spark, *rows):
    schema = build_schema(**NOTES_SPEC.columns, revision=LONG)
    return create_small_df(
        spark, schema, [dict(zip(schema.names, row)) for row in rows]
    )


def content(df):
    return sorted(df.collect(), key=repr)


@pytest.fixture
def notes(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path), NOTES_SPEC)


def test_new_table_is_empty_with_declared_schema(notes):
    assert notes.read().schema == build_schema(**NOTES_SPEC.columns)
    assert notes.read().isEmpty()


@pytest.mark.parametrize("write", [ParquetTable.upsert, ParquetTable.merge])
@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_keeps_highest_version_including_nulls_regardless_of_write_order(
    spark, notes, write, order
):
    batches = [
        load(
            spark,
            (MONDAY, "a", "old", 1),
            (MONDAY, "A", "new", 4),
            (TUESDAY, "a", "only", 0),
        ),
        load(
            spark,
            (MONDAY, "a", None, 3),
            (MONDAY, "a", "older", 2),
            (MONDAY, "A", "old", -1),
        ),
    ]
    for i in order:
        write(notes, batches[i], ["revision"])
    assert content(notes.read()) == [
        (MONDAY, "A", "new"),
        (MONDAY, "a", None),
        (TUESDAY, "a", "only"),
    ]


def test_merge_deduplicates_by_key_and_leaves_other_partitions_untouched(
    spark, notes, tmp_path
):
    notes.merge(
        load(spark, (MONDAY, "a", "old"), (MONDAY, "b", "kept"), (TUESDAY, "a", "kept"))
    )
    tuesday_files = list_data_files(tmp_path / f"notes/day={TUESDAY}")
    notes.merge(load(spark, (MONDAY, "a", "new")))
    assert content(notes.read_merged()) == [
        (MONDAY, "a", "new"),
        (MONDAY, "b", "kept"),
        (TUESDAY, "a", "kept"),
    ]
    assert list_data_files(tmp_path / f"notes/day={TUESDAY}") == tuesday_files != []


def test_merge_uses_single_shuffle_with_map_side_deduplication(
    spark, notes, monkeypatch
):
    plans = []
    monkeypatch.setattr(notes, "_rewrite", lambda df: plans.append(get_query_plan(df)))
    notes.merge(load(spark, (MONDAY, "a", "new")))
    assert plans[0].count(") Exchange") == 1 and plans[0].index(
        ") WindowGroupLimit"
    ) < plans[0].index(") Exchange")


def test_failed_merge_leaves_table_unchanged(spark, notes):
    notes.merge(load(spark, (MONDAY, "a", "old")))
    with pytest.raises(SparkRuntimeException, match="has no day"):
        notes.merge(
            load(spark, (MONDAY, "a", "new"), (None, "b", "undated")).repartition(2)
        )
    assert content(notes.read()) == [(MONDAY, "a", "old")]


def test_empty_input_writes_nothing(spark, notes, tmp_path):
    notes.merge(load(spark))
    notes.upsert(load(spark))
    assert list_data_files(tmp_path) == []


def test_retried_batch_appends_only_missing_or_changed_rows(spark, notes):
    notes.upsert(
        load(spark, (MONDAY, "a", None), (MONDAY, "b", "first try")), batch=Batch(5)
    )
    full_batch_df = load(
        spark,
        (MONDAY, "a", None),
        (MONDAY, "b", "second try"),
        (TUESDAY, "c", "missing"),
    )
    for _ in range(2):
        notes.upsert(full_batch_df, batch=Batch(5, is_retry=True))
    assert content(notes.read()) == content(full_batch_df.drop("revision"))
    assert notes.writes().count() == 4


def test_retry_can_restore_value_from_earlier_attempt(spark, notes):
    for attempt, note in enumerate(["deployed", "candidate", "deployed"]):
        notes.upsert(
            load(spark, (MONDAY, "a", note)), batch=Batch(5, is_retry=attempt > 0)
        )
    assert collect_column(notes.read(), "note") == ["deployed"]


@pytest.mark.parametrize("has_landed", [False, True])
def test_retry_avoids_shuffle_when_previous_write_is_complete_or_absent(
    spark, notes, monkeypatch, has_landed
):
    full_batch_df = load(
        spark,
        (MONDAY, "a", None),
        (MONDAY, "b", "twice"),
        (MONDAY, "b", "twice"),
        (TUESDAY, "c", ""),
    )
    notes.upsert(full_batch_df, batch=Batch(4))
    if has_landed:
        notes.upsert(full_batch_df, batch=Batch(5))

    plans, original_writer = [], notes._writer
    monkeypatch.setattr(
        notes,
        "_writer",
        lambda df: plans.append(get_query_plan(df)) or original_writer(df),
    )
    notes.upsert(full_batch_df, batch=Batch(5, is_retry=True))
    assert not [plan for plan in plans if "Exchange" in plan]
    assert notes.writes().count() == 8


@pytest.mark.parametrize(
    ("attempt", "retry"),
    [
        ([(MONDAY, "a", "old")] * 2, [(MONDAY, "a", "new")] * 2),
        (
            [(MONDAY, "a", "x"), (MONDAY, "b", "y")],
            [(MONDAY, "a", "y"), (MONDAY, "b", "x")],
        ),
        ([(MONDAY, "a", None)], [(MONDAY, "a", "")]),
        ([(MONDAY, None, "no name")], [(MONDAY, None, "no name")]),
        ([(None, "a", "no day")], [(None, "a", "no day"), (MONDAY, "b", "missing")]),
        ([], []),
    ],
    ids=[
        "repeated rows",
        "swapped values",
        "null text",
        "null key",
        "null day",
        "empty",
    ],
)
def test_retry_upserts_edge_case_rows_without_duplicates(spark, notes, attempt, retry):
    notes.upsert(load(spark, *attempt), batch=Batch(5))
    notes.upsert(load(spark, *retry), batch=Batch(5, is_retry=True))
    assert content(notes.read()) == content(
        load(spark, *retry).drop("revision").distinct()
    )


def test_compaction_preserves_current_rows_and_versions(spark, notes):
    for revision in (1, 3):
        notes.upsert(
            load(
                spark,
                (MONDAY, "a", f"r{revision}", revision),
                (TUESDAY, "a", "", revision),
            ),
            ["revision"],
        )
    notes.compact([MONDAY])
    assert notes.writes().count() == 3
    notes.compact()
    assert notes.writes().count() == 2
    notes.upsert(load(spark, (MONDAY, "a", "r2", 2)), ["revision"])
    assert content(notes.read()) == [(MONDAY, "a", "r3"), (TUESDAY, "a", "")]


def test_key_lookup_uses_partition_pruning_and_predicate_pushdown(spark, notes):
    notes.upsert(load(spark, (MONDAY, "a", "x")))
    plan = get_query_plan(notes.read().filter("day = date '2024-04-01' and name = 'a'"))
    assert "= 2024-04-01" in plan.split("PartitionFilters")[1].splitlines()[0]
    assert "EqualTo(name,a)" in plan


def test_table_rejects_schema_mismatch(spark, notes, tmp_path):
    with pytest.raises(ValueError, match="holds a table of"):
        ParquetTable(
            spark,
            str(tmp_path),
            replace(NOTES_SPEC, columns={**NOTES_SPEC.columns, "note": LONG}),
        )
    with pytest.raises(ValueError, match="lack the columns"):
        notes.upsert(load(spark).drop("note"))


def test_connector_upsert_deduplicates_input_by_key(spark, tmp_path):
    connector_table = ConnectorTable(spark, NOTES_SPEC, "orc", {"path": str(tmp_path)})
    connector_table.upsert(
        load(spark, (MONDAY, "a", "new", 2), (MONDAY, "a", "old", 1)), ["revision"]
    )
    assert content(connector_table.read()) == [(MONDAY, "a", "new")]


def test_connector_store_sets_name_option_for_each_table(spark, tmp_path):
    names = TableNames(metrics="pipeline_metrics")
    store = Store.connect(
        spark, str(tmp_path), "mongodb", {"database": "payments"}, "collection", names
    )
    assert store.alerts.options == {
        "database": "payments",
        "collection": "fraud_alerts",
    }
    assert store.metrics.options["collection"] == "pipeline_metrics"


def test_snapshots_rotate_and_uncommitted_snapshot_is_ignored(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "SNAPSHOTS_KEPT", 3)
    snapshot_store = snapshots.SnapshotStore(
        spark, str(tmp_path), build_schema(id=LONG)
    )
    for batch_id in range(4):
        snapshot_store.publish(
            spark.range(batch_id, batch_id + 1, numPartitions=1), Batch(batch_id)
        )
    spark.range(4, 5).write.mode("overwrite").parquet(str(tmp_path / "slot-1"))
    assert (
        collect_column(snapshot_store.latest(), "id")
        == collect_column(snapshot_store.before(Batch(4, is_retry=True)), "id")
        == [3]
    )
    assert len(list(tmp_path.iterdir())) == 3


def test_rescoring_creates_alerts_with_severity_and_is_idempotent(
    spark, odd, model, tmp_path
):
    transactions, alerts = (
        ParquetTable(spark, str(tmp_path), spec) for spec in (TRANSACTIONS, ALERTS)
    )
    load_write_log(transactions, read_table(spark, odd, "txn_writes"), loads=1)
    rescore(transactions, alerts, model)
    first_run_contents = [
        repr(content(target.read_merged())) for target in (transactions, alerts)
    ]

    assert set(collect_column(rescore(transactions, alerts, model), "flag_change")) == {
        "kept",
        "none",
    }
    assert [
        repr(content(target.read_merged())) for target in (transactions, alerts)
    ] == first_run_contents
    flagged_df = (
        transactions.read()
        .filter("is_flagged")
        .select("txn_date", "event_time", "transaction_id")
    )
    assert set(
        alerts.read().dropna(subset="severity").select(*ALERTS.key).collect()
    ) == set(flagged_df.collect())


def test_rescoring_one_day_reopens_its_alerts_and_leaves_other_days_unchanged(
    spark, model, tmp_path
):
    transactions, alerts = (
        ParquetTable(spark, str(tmp_path), spec) for spec in (TRANSACTIONS, ALERTS)
    )
    rows = [
        {
            **ACCOUNT_DRAIN_PAYMENT,
            "txn_date": day,
            "event_time": NOON,
            "transaction_id": "t",
        }
        for day in (MONDAY, TUESDAY)
    ]
    transactions.merge(table(spark, "txn_writes", rows))
    alerts.merge(
        table(
            spark, "alert_writes", [{**rows[0], "alert_date": MONDAY, "reviewed": True}]
        )
    )

    assert collect_column(
        rescore(transactions, alerts, model, [MONDAY]), "flag_change"
    ) == ["raised"]
    assert collect_column(transactions.read().orderBy("txn_date"), "model_version") == [
        model.version,
        None,
    ]
    assert alerts.read().select("model_version", "reviewed").collect() == [
        (model.version, False)
    ]


def test_rescoring_replaces_alert_that_has_higher_write_id(spark, model, tmp_path):
    transactions, alerts = (
        ParquetTable(spark, str(tmp_path), spec) for spec in (TRANSACTIONS, ALERTS)
    )
    row = {
        **ACCOUNT_DRAIN_PAYMENT,
        "txn_date": MONDAY,
        "alert_date": MONDAY,
        "event_time": NOON,
        "transaction_id": "t",
    }
    load_write_log(transactions, table(spark, "txn_writes", [{**row, "write_id": 1}]))
    load_write_log(
        alerts,
        table(
            spark, "alert_writes", [{**row, "write_id": 9, "model_version": "retired"}]
        ),
    )
    rescore(transactions, alerts, model)
    assert collect_column(alerts.read(), "model_version") == [model.version]


def test_interrupted_archive_run_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    store_path = str(tmp_path / "store")
    archive_path = str(tmp_path / "archive")
    sunday = date(2024, 3, 31)
    transactions, alerts, _ = TableNames().open(spark, store_path)
    txn_dates = {"alone": sunday, "open": MONDAY, "closed": MONDAY, "recent": TUESDAY}
    rows = [
        {
            **ACCOUNT_DRAIN_PAYMENT,
            "txn_date": day,
            "event_time": NOON,
            "transaction_id": txn_id,
        }
        for txn_id, day in txn_dates.items()
    ]
    transactions.merge(table(spark, "txn_writes", rows))
    alert_rows = [
        {**row, "alert_date": MONDAY, "reviewed": reviewed}
        for row, reviewed in ((rows[1], None), (rows[2], True))
    ]
    alerts.merge(table(spark, "alert_writes", alert_rows))
    original_rows = content(transactions.read())
    tuesday_files = list_data_files(tmp_path / f"store/transactions/txn_date={TUESDAY}")

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(ParquetTable, "retain", None)
        archive_old_days(spark, store_path, archive_path, TUESDAY)
    assert content(transactions.read()) == original_rows
    for _ in range(2):
        archive_old_days(spark, store_path, archive_path, TUESDAY)

    archive_table = ParquetTable(spark, archive_path, TRANSACTIONS)
    assert sorted(collect_column(transactions.read(), "transaction_id")) == [
        "open",
        "recent",
    ]
    assert (
        content(transactions.read_merged().union(archive_table.read_merged()))
        == original_rows
    )
    assert collect_column(alerts.read(), "transaction_id") == ["open"]
    assert (
        list_data_files(tmp_path / f"store/transactions/txn_date={TUESDAY}")
        == tuesday_files
    )
    with pytest.raises(ValueError, match="its own archive"):
        archive_old_days(spark, store_path, f"{store_path}/", TUESDAY)


def test_refresh_overwrites_previous_output(spark, odd, tmp_path):
    def refresh_outputs():
        current_dfs = [
            read(spark, odd)
            for read in (stored_transactions, stored_alerts, stored_batches)
        ]
        refresh_store_dashboard(*current_dfs, str(tmp_path))
        refresh_broker_dashboard(
            read_table(spark, odd, "metric_samples"), str(tmp_path)
        )
        rebuild_txn_counts(current_dfs[0], str(tmp_path))
        quarantine_messages(read_table(spark, odd, "topic_messages"), str(tmp_path))
        return {
            path.name: spark.read.parquet(str(path)).count()
            for path in tmp_path.iterdir()
        }

    row_counts = refresh_outputs()
    assert len(row_counts) == 6 and all(row_counts.values())
    assert refresh_outputs() == row_counts
