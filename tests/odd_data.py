"""Generate a small dataset with a high proportion of edge cases.

All data is synthetic, including the malformed messages and CSV lines. Values are drawn from small
pools to produce frequent ties, duplicate keys and nulls. One hot account has a third of the rows.
"""

import json
import math
import random
import shutil
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.operators.history import SOURCE_COLUMN_MAP
from tillwatch.schemas import MONEY_COLUMNS, PAYMENT_TYPES, TABLES
from tillwatch.sources.tables import table_path

MODEL_TABLES = ("model_bundles", "model_nodes")
MONTH_END = datetime(2024, 4, 1, tzinfo=UTC)

HOT_ACCOUNT = "C700100200"
ACCOUNT_NAMES = [f"C{i}" for i in range(24)] + [
    "M1",
    "m1",
    " M1",
    "Ｍ1",
    "C1 ",
    "",
    "\U0001f600",
    "￮",
    "C" * 300,
]
TYPES = [
    *PAYMENT_TYPES,
    *["TRANSFER", "CASH_OUT"] * 3,
    "transfer",
    "CASH_OUT ",
    "",
    None,
]
AMOUNTS = [
    0.0,
    0.0,
    0.0,
    -1.0,
    -0.004,
    0.1,
    1.005,
    2.675,
    -1234.5,
    6000.0,
    1e7,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
SCORES = [0.3, 0.49, 0.5, 0.6, 0.75, math.nan, math.inf, None]
LABELS = [0, 0, 0, 0, 1, 1, 2, None]

MALFORMED_MESSAGES = [
    None,
    "",
    " ",
    "ping",
    "null",
    "42",
    "[]",
    "{}",
    '[{"step": 1}]',
    '{"step": 1} x',
    "{'step': 1}",
]
EDGE_CASE_JSON_VALUES = {
    "step": ["7", 7.5, 2**31, True, [1]],
    "amount": ["12.5", "NaN", "-Infinity", 3, {"amount": 1}],
    "name_dest": [17, False],
    "name_orig": [None, ""],
    "event_time": [
        "2024-04-01T23:30:00-02:00",
        "2024-04-01T10:00:00+23:30",
        "2024-04-01T10:00:00+24:00",
        "1969-12-31T23:59:59.999999Z",
        "2024-04-01T10:00:00",
        "2024-04-01T10:00:00.5Z",
        "2024-02-30T10:00:00Z",
        "2024-04-01T24:00:00Z",
        "2024-04-01 10:00:00",
        "2024-04-01T10:00Z",
        "2024-04-01T10:00:00.1234567Z",
        "2024-04-01T10:00:00Z\n",
        1711965600,
    ],
}
EDGE_CASE_CSV_FIELDS = [
    "",
    '""',
    '"',
    "x",
    " 1",
    "1.5",
    "+1",
    "1e3",
    "1e999",
    "NaN",
    "1d",
    '"1,000"',
    '"a ""b"""',
    "2147483648",
]


class _EdgeCaseDataBuilder(random.Random):
    def name(self):
        return HOT_ACCOUNT if self.random() < 1 / 3 else self.choice(ACCOUNT_NAMES)

    def time(self, end=MONTH_END):
        seconds = self.choice(
            [
                self.randrange(1, 80),
                1800 * self.randrange(1, 8),
                self.randrange(1, 400_000),
            ]
        )
        return end - timedelta(
            seconds=seconds, microseconds=self.choice([0, 0, 0, 1, 999_999])
        )

    def or_null(self, value):
        return None if self.random() < 0.06 else value

    def payment(self):
        amounts = {
            name: self.choice([self.choice(AMOUNTS), round(self.expovariate(2e-4), 2)])
            for name in MONEY_COLUMNS
        }
        if self.random() < 0.3:
            amounts["newbalance_orig"] = 0.0
        accounts = {
            column: self.or_null(self.name()) for column in ("name_orig", "name_dest")
        }
        return {
            "step": self.or_null(self.randrange(760)),
            "type": self.choice(TYPES),
            **accounts,
            **amounts,
        }

    def event(self, end=MONTH_END):
        key = {
            "transaction_id": self.choice(
                ["hot", f"t{self.randrange(90)}", f"T{self.randrange(90)} "]
            )
        }
        labels = {
            "is_fraud_label": self.choice(LABELS),
            "is_flagged_fraud_label": self.choice(LABELS),
        }
        return {**key, "event_time": self.time(end), **self.payment(), **labels}

    def with_repeats(self, rows, row_factory, key_columns):
        exact_duplicates = [dict(self.choice(rows)) for _ in range(len(rows) // 8)]
        key_conflicts = [
            {**row_factory(), **{name: row[name] for name in key_columns}}
            for row in self.choices(rows, k=len(rows) // 4)
        ]
        return self.sample(
            rows + exact_duplicates + key_conflicts,
            len(rows) + len(exact_duplicates) + len(key_conflicts),
        )

    def numbered(self, rows, id_column):
        return [
            {**row, id_column: row_id}
            for row, row_id in zip(rows, self.sample(range(-50, 10**6), len(rows)))
        ]

    def stored(self):
        event = {**self.event(), "name_orig": self.name()}
        partition_date = event["event_time"].date() - timedelta(
            days=self.random() < 0.05
        )
        return {
            **event,
            "txn_date": partition_date,
            "alert_date": partition_date,
            "batch_id": self.or_null(
                self.choice([3, self.randrange(40), self.randrange(40)])
            ),
            "anomaly_score": self.choice([self.choice(SCORES), self.random()]),
            "is_flagged": self.choice([True, False, None]),
            "model_version": self.choice(["a", "a", "b", "", None]),
            "severity": self.choice(["MEDIUM", "HIGH", "CRITICAL", "high", None]),
            "reviewed": self.choice([True, False, None]),
        }

    def message_value(self, event):
        fields = {**event, "event_time": event["event_time"].isoformat()}
        if self.random() < 0.3:
            name = self.choice(list(EDGE_CASE_JSON_VALUES))
            fields[name] = self.choice(EDGE_CASE_JSON_VALUES[name])
        sampled_fields = dict(
            self.sample(list(fields.items()), len(fields) - (self.random() < 0.2))
        )
        payload = json.dumps(
            {"client": {"amount": 1, "type": "APP"}, **sampled_fields},
            indent=self.choice([None, 1]),
        )
        return self.choices(
            [
                payload,
                payload[: self.randrange(len(payload))],
                self.choice(MALFORMED_MESSAGES),
            ],
            [12, 1, 2],
        )[0]

    def topic_messages(self):
        end = MONTH_END + timedelta(days=1, seconds=40)
        events = [self.event(end) for _ in range(220)]
        events = self.with_repeats(
            events, lambda: self.event(end), ["transaction_id", "event_time"]
        )
        partition_offsets = self.sample(
            [(partition, 2**31 - 60 + i) for partition in range(3) for i in range(130)],
            len(events),
        )
        return [
            {
                "partition_no": partition,
                "msg_offset": offset,
                "arrived_at": self.time(end),
                "msg_key": self.or_null(event["name_orig"]) if partition else None,
                "msg_value": self.message_value(event),
            }
            for event, (partition, offset) in zip(events, partition_offsets)
        ]

    def line(self, header):
        values = {
            **self.payment(),
            "is_fraud": self.choice(LABELS),
            "is_flagged_fraud": self.choice(LABELS),
        }
        fields = [
            values.get(SOURCE_COLUMN_MAP.get(name.strip('"')), '"a, b"')
            for name in header
        ]
        fields = [
            "" if value is None or str(value) in ("nan", "inf", "-inf") else str(value)
            for value in fields
        ]
        if self.random() < 0.3:
            fields[self.randrange(len(fields))] = self.choice(EDGE_CASE_CSV_FIELDS)
        return ",".join(
            self.choices(
                [fields, fields[:-1], [*fields, ""], header, []], [20, 1, 1, 1, 1]
            )[0]
        )

    def history_csv(self):
        columns = list(SOURCE_COLUMN_MAP)
        headers = [
            columns,
            [f'"{name}"' for name in reversed(columns)],
            ["memo", *columns],
            columns[1:],
            columns,
            columns,
        ]
        rows = []
        for file_id, (header, n_rows) in enumerate(
            zip(headers, [160, 70, 70, 10, 0, 10])
        ):
            lines = [",".join(header), *(self.line(header) for _ in range(n_rows))]
            rows += [
                {"file_id": file_id, "line_no": line_no, "line_text": text}
                for line_no, text in enumerate(lines, 1)
            ]
        return [row for row in rows if (row["file_id"], row["line_no"]) != (5, 1)]

    def metric_samples(self):
        rows = []
        for metric in (
            "current_offset",
            "consumergroup_lag",
            "under_replicated",
            "partitions",
            "up",
        ):
            for target, topic, partition, group in [
                ("a", "transactions", 0, "scorer"),
                ("a", "transactions", None, None),
                ("b", "transactions", 0, ""),
                ("b", None, 1, "scorer"),
            ]:
                labels = {
                    "target_name": target,
                    "topic": topic,
                    "partition_no": partition,
                    "consumer_group": group,
                }
                ts = MONTH_END - timedelta(seconds=4400)
                counter = 0
                while ts < MONTH_END:
                    counter = self.choices(
                        [counter + self.randrange(900), self.randrange(9)], [12, 1]
                    )[0]
                    reading = counter % 2 if metric == "up" else counter
                    value = self.choices([reading, math.nan, math.inf], [14, 1, 1])[0]
                    sample = {
                        "ts": ts,
                        "metric": metric,
                        "job_name": "job",
                        **labels,
                        "sample_value": value,
                    }
                    rows += [sample] * self.choice([1, 1, 3])
                    ts += timedelta(
                        seconds=self.choice([2.5, 5, 10, 10, 10, 30, 60, 300, 310])
                    )
        return self.sample(rows, len(rows))

    def load_sends(self):
        runs = [
            (1, 5.0),
            (20, 5.0),
            (21, 10.0),
            (30, 10.0),
            (450, 20.0),
            (3, 40.0),
            (2, 1.0),
        ]
        rows = [
            {
                "run_id": run_id,
                "target_rate": rate,
                "duration_s": [60.0, 0.0, math.inf][run_id % 3],
                "sent_at": MONTH_END
                - timedelta(
                    seconds=3000 - 60 * rate + self.randrange(min(n_sends * 6, 700))
                ),
                "latency_ms": self.choices(
                    [self.random(), 1.0, math.nan, None], [6 * (n_sends > 2), 3, 1, 1]
                )[0],
            }
            for run_id, (n_sends, rate) in enumerate(runs)
            for _ in range(n_sends)
        ]
        return self.numbered(rows, "send_id")

    def batch_writes(self):
        rows = []
        for _ in range(150):
            age_seconds = self.randrange(3200)
            latency_ms = 1000.0 if 1800 < age_seconds < 2200 else 10.0
            rows.append(
                {
                    "metric_date": self.time().date()
                    + timedelta(days=self.randrange(2)),
                    "batch_id": self.randrange(2, 60),
                    "processed_at": self.or_null(
                        MONTH_END - timedelta(seconds=age_seconds)
                    ),
                    "records_in_batch": self.or_null(self.randrange(99)),
                    "avg_latency_ms": self.choice(
                        [250.5, 999.0, latency_ms, math.nan, None]
                    ),
                    "alerts_in_batch": self.or_null(self.randrange(9)),
                }
            )
        return self.numbered(rows, "write_id")

    def tables(self):
        key_columns = ["transaction_id", "event_time", "name_orig"]
        writes = self.with_repeats(
            [self.stored() for _ in range(300)],
            self.stored,
            [*key_columns, "txn_date", "alert_date"],
        )
        alerts = [
            {**row, "name_orig": self.or_null(row["name_orig"])} for row in writes[:50]
        ]
        alerts = self.with_repeats(
            alerts + [self.stored() for _ in range(9)],
            self.stored,
            [*key_columns[:2], "alert_date"],
        )
        events = self.with_repeats(
            writes[:150] + [self.event() for _ in range(70)], self.event, key_columns
        )
        events = [
            {
                **row,
                **{name: self.or_null(row[name]) for name in key_columns},
                "arrived_at": self.time(),
            }
            for row in events
        ]
        history = [
            {
                **self.payment(),
                "is_fraud": self.choice(LABELS),
                "is_flagged_fraud": self.choice(LABELS),
            }
            for _ in range(300)
        ]
        return {
            "topic_messages": self.topic_messages(),
            "history_csv": self.history_csv(),
            "txn_history": self.numbered(history, "row_id"),
            "txn_events": self.numbered(events, "arrival_id"),
            "txn_writes": self.numbered(writes, "write_id"),
            "alert_writes": self.numbered(alerts, "write_id"),
            "batch_writes": self.batch_writes(),
            "metric_samples": self.metric_samples(),
            "load_sends": self.load_sends(),
        }


def write_data_dir(output_dir, model_source_dir, tables):
    """Write a data directory, copying the model tables from `model_source_dir`. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        if name in MODEL_TABLES:
            shutil.copyfile(
                table_path(model_source_dir, name), table_path(output_dir, name)
            )
        else:
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, table_path(output_dir, name))
    return str(output_dir)


def build_edge_case_tables(seed=1):
    return _EdgeCaseDataBuilder(seed).tables()
