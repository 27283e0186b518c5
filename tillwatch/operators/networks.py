"""Money flow analysis: account drains and their cash-outs, mule rings and fund tracing."""

from collections.abc import Callable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tillwatch.functions.clock import MICROS_PER_SECOND, micros_between
from tillwatch.functions.features import is_merchant_dest, orig_balance_wiped
from tillwatch.operators import joins
from tillwatch.operators.joins import hot_keys, lookup_join, salt_count, salted_join
from tillwatch.operators.ordering import (
    with_cumulative_aggregates,
    min_aggregate,
    sort_into_ranges,
)
from tillwatch.scratch import checkpoint, materialize_bucketed, scratch_folder
from tillwatch.sources.tables import create_empty_df

# Number of Arrow batches of edges that a task merges at a time, which bounds its memory use.
_BATCHES_PER_MERGE = 100
# In-memory size of a reached account's row, excluding the account name.
_ACCOUNT_BYTES = 48
_REACHED = "account string, first_reached_at timestamp, hops int"


def find_drain_pairs(transactions: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Pair each transfer that empties its sender with the recipient's next cash-out within `within_seconds`.

    This is an as-of join. Drains and cash-outs are sorted newest first per recipient, and a
    cumulative minimum gives each drain its next cash-out, so candidate pairs are never materialized.
    """
    is_cash_out = col("type") == "CASH_OUT"
    is_drain = (
        (col("type") == "TRANSFER")
        & (orig_balance_wiped() == 1)
        & isnotnull("name_dest")
    )
    detail_columns = ("event_time", "write_id", "amount", "is_flagged")
    mule_events = transactions.filter(is_drain | is_cash_out).select(
        when(is_cash_out, col("name_orig")).otherwise(col("name_dest")).alias("mule"),
        when(~is_cash_out, col("name_orig")).alias("victim"),
        is_cash_out.alias("is_cash_out"),
        *detail_columns,
    )
    # On equal timestamps the drain sorts first, so it does not match a simultaneous cash-out.
    sorted_df = sort_into_ranges(
        mule_events, [desc("event_time"), "is_cash_out", "write_id"], within=["mule"]
    )
    delay = micros_between("event_time", "cash_out.event_time")
    return (
        with_cumulative_aggregates(
            sorted_df,
            prior={
                "cash_out": min_aggregate(
                    when(col("is_cash_out"), struct(*detail_columns))
                )
            },
        )
        .filter(~col("is_cash_out") & (delay <= within_seconds * MICROS_PER_SECOND))
        .select(
            col("write_id").alias("transfer_write_id"),
            col("cash_out.write_id").alias("cash_out_write_id"),
            "victim",
            "mule",
            col("amount").alias("transfer_amount"),
            col("cash_out.amount").alias("cash_out_amount"),
            (delay / MICROS_PER_SECOND).alias("delay_s"),
            coalesce(col("is_flagged") | col("cash_out.is_flagged"), lit(False)).alias(
                "any_flagged"
            ),
        )
    )


def _make_local_component_merger() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the `mapInArrow` function that maps each node to the minimum-rank node of its local component."""

    def find_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
        parent = np.arange(n_nodes)
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return parent

    def merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_MERGE):
            endpoints = pa.concat_arrays(
                [batch[side] for side in ("high", "low") for batch in chunk]
            )
            rank_order = np.argsort(endpoints.field("rank").to_numpy(), kind="stable")
            encoded_nodes = endpoints.field("node").take(rank_order).dictionary_encode()
            codes = np.empty(len(endpoints), np.int64)
            codes[rank_order] = encoded_nodes.indices
            nodes = encoded_nodes.dictionary
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes.take(find_roots(*np.split(codes, 2), len(nodes))),
                }
            )

    return merge_components


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label every node of the materialized edge list (a, b) with a representative of its component.

    Each iteration ranks the nodes randomly, range-partitions the edges by the endpoint with the
    larger rank, and merges components locally in each task. A node seen by several tasks connects
    their roots, and those edges form the next iteration's graph. Each iteration is expected to
    eliminate a constant fraction of the nodes (Bögeholz et al., "In-database connected component
    analysis", ICDE 2020), so even a long chain takes O(log n) iterations. A high-degree node is
    spread across tasks and gets one root from each.
    """
    levels = []
    node_type = edges.schema["a"].dataType.simpleString()
    n_edges = edges.count()
    while True:
        endpoints = [
            struct(
                xxhash64(lit(f"pass {len(levels)}"), column).alias("rank"),
                col(column).alias("node"),
            )
            for column in ("a", "b")
        ]
        node_roots = checkpoint(
            edges.select(
                greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
            )
            .distinct()
            .repartitionByRange("high", "low")
            .sortWithinPartitions("high", "low")
            # More edges per task means fewer iterations.
            .coalesce(1 + n_edges // links_per_task)
            .mapInArrow(
                _make_local_component_merger(), f"node {node_type}, root {node_type}"
            )
            .groupBy("node")
            .agg(collect_set("root").alias("roots"))
        )
        levels.append(node_roots.select("node", array_min("roots").alias("component")))
        edges = node_roots.select(
            array_min("roots").alias("a"), explode("roots").alias("b")
        ).filter("a != b")
        if not (n_edges := edges.count()):
            break

    labels = levels.pop()
    for level in reversed(levels):
        component_mapping = labels.toDF("component", "merged_into")
        relabelled = lookup_join(
            level, component_mapping, "component", spread_by=["node"], how="left"
        )
        labels = checkpoint(
            relabelled.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def alert_rings(alerts: DataFrame) -> DataFrame:
    """Return each account linked to another by an alert, with its ring's id and size.

    Payments to merchants are excluded, because merchants are paid by too many unrelated accounts.
    """
    sender = col("name_orig")
    recipient = col("name_dest")
    edges = checkpoint(
        alerts.filter(
            (sender != "")
            & (recipient != "")
            & (sender != recipient)
            & (is_merchant_dest() == 0)
        ).select(sender.alias("a"), recipient.alias("b"))
    )
    members = connected_components(edges)
    out_degrees = edges.groupBy(col("a").alias("node")).count()
    rings = (
        members.join(out_degrees, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("ring_id"),
            F.count("*").alias("ring_accounts"),
            F.sum("count").alias("ring_alerts"),
        )
    )
    labelled = salted_join(
        members, rings, "component", hot_keys(members, "component"), spread_by=["node"]
    )
    return labelled.select(
        col("node").alias("account"), "ring_id", "ring_accounts", "ring_alerts"
    )


def trace_funds(alerts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return every account reachable from alerted transfers through later transfers.

    Iteration k extends the paths by one hop, only from accounts whose arrival time improved in
    iteration k - 1. This finds both the earliest arrival and the fewest hops without enumerating paths.

    The transfers are shuffled once, bucketed by sender with hot keys salted. Each iteration reads
    only the transfers after its earliest arrival, and appends only the improved arrivals to a log.
    """
    spark = alerts.sparkSession
    reached_at = col("first_reached_at")
    is_transfer = (col("type") == "TRANSFER") & (col("name_dest") != "")
    edges = transactions.filter(is_transfer & isnotnull("name_orig")).select(
        "name_orig", "name_dest", "event_time"
    )
    edges = checkpoint(edges)
    n_salts = salt_count("name_orig", hot_keys(edges, "name_orig"))
    join_keys = ["name_orig", "salt"]
    salted = edges.withColumn("salt", pmod(F.hash("name_dest", "event_time"), n_salts))
    transfers = materialize_bucketed(salted, "transfers", join_keys, order="event_time")

    reached_dir = scratch_folder(spark, "reached")
    reader = spark.read.schema(_REACHED)
    create_empty_df(spark, _REACHED).drop("hops").write.parquet(f"{reached_dir}/hops=0")
    hop_transfers = alerts.filter(is_transfer)
    row_bytes = octet_length("account") + _ACCOUNT_BYTES
    for hops in count(1):
        arrivals = checkpoint(
            hop_transfers.groupBy(col("name_dest").alias("account")).agg(
                F.min("event_time").alias("time")
            )
        )
        size_bytes, earliest_micros = arrivals.agg(
            F.sum(row_bytes), F.min(unix_micros("time"))
        ).first()
        visited = reader.parquet(reached_dir)
        if not size_bytes:
            return visited.groupBy("account").agg(
                F.min(reached_at).alias("first_reached_at"),
                F.min("hops").alias("min_hops"),
            )

        maybe_broadcast = (
            broadcast if size_bytes <= joins.BROADCAST_BYTES else lambda df: df
        )
        unimproved = (
            visited.join(maybe_broadcast(arrivals), "account")
            .filter(reached_at <= col("time"))
            .select("account")
        )
        improved = arrivals.join(unimproved, "account", "left_anti").withColumnRenamed(
            "time", "first_reached_at"
        )
        improved.write.parquet(f"{reached_dir}/hops={hops}")

        frontier = reader.parquet(f"{reached_dir}/hops={hops}").withColumnRenamed(
            "account", "name_orig"
        )
        frontier = frontier.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
        later_transfers = transfers.filter(
            col("event_time") > timestamp_micros(lit(earliest_micros))
        )
        hop_transfers = later_transfers.join(
            maybe_broadcast(frontier), join_keys
        ).filter(col("event_time") > reached_at)
