"""Explicit schema definitions. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PAYMENT_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

PAYMENT_COLUMNS = {
    "step": INT,
    "type": STRING,
    "amount": DOUBLE,
    "name_orig": STRING,
    "oldbalance_org": DOUBLE,
    "newbalance_orig": DOUBLE,
    "name_dest": STRING,
    "oldbalance_dest": DOUBLE,
    "newbalance_dest": DOUBLE,
}
MONEY_COLUMNS = tuple(
    name for name, data_type in PAYMENT_COLUMNS.items() if data_type == DOUBLE
)

HISTORY_COLUMNS = {**PAYMENT_COLUMNS, "is_fraud": INT, "is_flagged_fraud": INT}

EVENT_COLUMNS = {
    "transaction_id": STRING,
    "event_time": TIMESTAMP,
    **PAYMENT_COLUMNS,
    "is_fraud_label": INT,
    "is_flagged_fraud_label": INT,
}

MESSAGE_COLUMNS = {
    "partition_no": INT,
    "msg_offset": LONG,
    "arrived_at": TIMESTAMP,
    "msg_key": STRING,
    "msg_value": STRING,
}

QUARANTINE_KEY = ("arrival_date", "partition_no", "msg_offset")
QUARANTINE_COLUMNS = {"arrival_date": DATE, **MESSAGE_COLUMNS, "reason": STRING}

TRANSACTION_KEY = ("txn_date", "name_orig", "event_time", "transaction_id")
TRANSACTION_COLUMNS = {
    "txn_date": DATE,
    "name_orig": STRING,
    "event_time": TIMESTAMP,
    "transaction_id": STRING,
    **PAYMENT_COLUMNS,
    "anomaly_score": DOUBLE,
    "is_flagged": BOOLEAN,
    "model_version": STRING,
}

ALERT_KEY = ("alert_date", "event_time", "transaction_id")
ALERT_COLUMNS = {
    "alert_date": DATE,
    "transaction_id": STRING,
    "event_time": TIMESTAMP,
    "name_orig": STRING,
    "name_dest": STRING,
    "type": STRING,
    "amount": DOUBLE,
    "anomaly_score": DOUBLE,
    "severity": STRING,
    "model_version": STRING,
    "reviewed": BOOLEAN,
}

# avg_latency_ms is the wall-clock duration of the whole batch, not a per-row average.
BATCH_METRIC_KEY = ("metric_date", "batch_id")
BATCH_METRIC_COLUMNS = {
    "metric_date": DATE,
    "batch_id": LONG,
    "processed_at": TIMESTAMP,
    "records_in_batch": INT,
    "avg_latency_ms": DOUBLE,
    "alerts_in_batch": INT,
}

NODE_COLUMNS = {
    "tree_id": LONG,
    "node_id": LONG,
    "feature_no": INT,
    "cut": DOUBLE,
    "left_id": LONG,
    "right_id": LONG,
    "node_depth": INT,
    "n_rows": INT,
}

# Schemas of the tables in a data directory, each stored as <name>.parquet.
TABLES = {
    "topic_messages": build_schema(**MESSAGE_COLUMNS),
    "history_csv": build_schema(file_id=LONG, line_no=LONG, line_text=STRING),
    "txn_history": build_schema(row_id=LONG, **HISTORY_COLUMNS),
    "txn_events": build_schema(arrival_id=LONG, arrived_at=TIMESTAMP, **EVENT_COLUMNS),
    "txn_writes": build_schema(write_id=LONG, batch_id=LONG, **TRANSACTION_COLUMNS),
    "alert_writes": build_schema(write_id=LONG, **ALERT_COLUMNS),
    "batch_writes": build_schema(write_id=LONG, **BATCH_METRIC_COLUMNS),
    "metric_samples": build_schema(
        ts=TIMESTAMP,
        metric=STRING,
        job_name=STRING,
        target_name=STRING,
        topic=STRING,
        partition_no=INT,
        consumer_group=STRING,
        sample_value=DOUBLE,
    ),
    "load_sends": build_schema(
        send_id=LONG,
        run_id=LONG,
        target_rate=DOUBLE,
        duration_s=DOUBLE,
        sent_at=TIMESTAMP,
        latency_ms=DOUBLE,
    ),
    "model_bundles": build_schema(
        model_version=STRING,
        anomaly_threshold=DOUBLE,
        trained_on_rows=LONG,
        contamination=DOUBLE,
        max_samples=INT,
        feature_columns=ArrayType(STRING),
        scaler_mean=ArrayType(DOUBLE),
        scaler_scale=ArrayType(DOUBLE),
    ),
    "model_nodes": build_schema(model_version=STRING, **NODE_COLUMNS),
}
