"""Broadcast and salted joins for handling skewed join keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillwatch.session import get_shuffle_partitions

BROADCAST_BYTES = 32 * 1024 * 1024

# Fraction of rows sampled to detect hot keys. It affects a join's partitioning, never its result.
_PROBE_SHARE = 0.01
# Sample counts below this may be noise, and represent too few rows to slow down a task.
_MIN_SIGHTINGS = 20
# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 16


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of `rows` with a single aggregation. Return 0 if it is empty."""
    row_size = lit(16 * len(rows.columns))
    for field in rows.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return rows.agg(F.sum(row_size)).first()[0] or 0


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to `rows` if its estimated size is at most BROADCAST_BYTES."""
    return broadcast(rows) if estimate_size_bytes(rows) <= BROADCAST_BYTES else rows


def hot_keys(rows: DataFrame, key: str) -> dict[object, int]:
    """Return the salt count for each key estimated to fill at least half a shuffle partition.

    There are at most two such keys per partition. Salt counts are proportional to key frequency,
    rounded up to a power of two, so their total also scales with the number of partitions.
    """
    counts = rows.select(key).dropna().sample(_PROBE_SHARE, seed=0).groupBy(key).count()
    load = (
        col("count")
        * get_shuffle_partitions(rows.sparkSession)
        / counts.agg(F.sum("count")).scalar()
    )
    skewed = (
        counts.filter(col("count") >= _MIN_SIGHTINGS)
        .select(key, load.alias("filled"))
        .filter("filled >= 0.5")
    )
    return {
        value: 2 ** math.ceil(math.log2(load * _SALTS_PER_PARTITION))
        for value, load in skewed.collect()
    }


def salt_count(key: str, hot_key_salts: Mapping[object, int]) -> Column:
    """Look up the salt count for a row's key in a `hot_keys` result, defaulting to 1."""
    cases = [
        when(col(key).isin([k for k in hot_key_salts if hot_key_salts[k] == n]), n)
        for n in set(hot_key_salts.values())
    ]
    return coalesce(*cases, lit(1))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_key_salts: Mapping[object, int],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `facts` to a `lookup` of any size that has one row per join key.

    Fact rows with a hot key (see `hot_keys`) or a null key are salted by the hash of the `spread_by`
    columns to distribute them across partitions. Lookup rows for hot keys are replicated once per salt.
    """
    if not hot_key_salts and how == "inner":
        return facts.join(lookup, key)
    null_key_salts = when(
        isnull(key), _SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    )
    n_salts = coalesce(null_key_salts, salt_count(key, hot_key_salts))
    return (
        facts.withColumn("_salt", pmod(F.hash(*spread_by), n_salts))
        .join(
            lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1))),
            [key, "_salt"],
            how,
        )
        .drop("_salt")
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Broadcast `lookup` if its `size` in bytes (estimated if omitted) is small enough, else use `salted_join`."""
    if (estimate_size_bytes(lookup) if size is None else size) <= BROADCAST_BYTES:
        return facts.join(broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, hot_keys(facts, key), spread_by, how)
