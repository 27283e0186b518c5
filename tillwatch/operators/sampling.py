"""Seeded samples and splits of exact size.

Each row gets a sampling hash (`ticket`) of its identity columns and the seed. A sample of k rows
is the k lowest hashes, so it does not depend on the input's order or partitioning. Since the
hashes are uniform, the k-th is found from histograms of their leading bits. The sample is then a
plain filter, and the rows themselves are never sorted or shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillwatch.functions.columns import floor_div
from tillwatch.functions.quality import LEGIT, is_labelled
from tillwatch.scratch import checkpoint

TRAIN, TEST = "train", "test"

TICKET_BITS = 60
# Each pass over the hashes narrows the search by this many bits, until at most MAX_CANDIDATES remain per stratum.
HISTOGRAM_BITS = 10
MAX_CANDIDATES = 10_000
HEAD_SLICES = 32

QuotaFunction = Callable[[Mapping[int, int]], Mapping[int, int]]


def ticket(identity: Sequence[str], seed: int, purpose: str) -> Column:
    """Return a uniform integer hash below 2**TICKET_BITS. Hashes for different purposes are independent."""
    hashed = xxhash64(lit(f"{purpose}/{seed}"), *identity)
    return shiftrightunsigned(hashed, 64 - TICKET_BITS)


@dataclass(frozen=True)
class _CutoffSearch:
    """The location of a stratum's last sampled row: the `rank`-th of the `size` rows in `bucket`."""

    bucket: int
    size: int
    rank: int


def _find_cutoff_bucket(histogram: Mapping[int, int], rank: int) -> _CutoffSearch:
    for bucket, size in sorted(histogram.items()):
        if rank <= size:
            return _CutoffSearch(bucket, size, rank)
        rank -= size
    raise ValueError("The input changed while it was being sampled")


def _collect_histograms(hashes_df: DataFrame, shift: int) -> dict[int, dict[int, int]]:
    histograms: dict[int, dict[int, int]] = {}
    counts = hashes_df.groupBy("stratum", shiftright("place.ticket", shift)).count()
    for stratum, bucket, size in counts.collect():
        histograms.setdefault(stratum, {})[bucket] = size
    return histograms


def _candidates(
    hashes_df: DataFrame, searches: Mapping[int, _CutoffSearch], shift: int
) -> DataFrame:
    cutoff_buckets = [
        when(col("stratum") == s, search.bucket) for s, search in searches.items()
    ]
    return hashes_df.filter(
        shiftright("place.ticket", shift) == coalesce(*cutoff_buckets)
    )


def _build_sample_condition(
    df: DataFrame,
    stratum: Column,
    row_hash: Column,
    identity: Sequence[str],
    quota_fn: QuotaFunction,
) -> Column:
    """Build a filter condition that selects exactly each stratum's quota. Assumes few strata.

    `quota_fn` maps the stratum sizes to the number of rows to sample from each.
    """
    sort_key = struct(row_hash.alias("ticket"), *identity)
    hashes_df = df.select(stratum.alias("stratum"), sort_key.alias("place"))

    shift = TICKET_BITS - HISTOGRAM_BITS
    histograms = _collect_histograms(hashes_df, shift)
    quotas = quota_fn(
        {s: sum(histogram.values()) for s, histogram in histograms.items()}
    )
    searches = {
        s: _find_cutoff_bucket(histograms[s], quota)
        for s, quota in quotas.items()
        if quota
    }
    if not searches:
        return lit(False)
    while any(search.size > MAX_CANDIDATES for search in searches.values()):
        if shift == 0:
            raise ValueError(f"The columns {list(identity)} do not identify a row")
        histograms = _collect_histograms(
            _candidates(hashes_df, searches, shift), shift - HISTOGRAM_BITS
        )
        searches = {
            s: _find_cutoff_bucket(histograms[s], search.rank)
            for s, search in searches.items()
        }
        shift -= HISTOGRAM_BITS

    candidates = _candidates(hashes_df, searches, shift).collect()
    is_sampled = lit(False)
    for s, search in searches.items():
        cutoff_key = sorted(row.place for row in candidates if row.stratum == s)[
            search.rank - 1
        ]
        cutoff = struct(*map(lit, cutoff_key)).cast(
            hashes_df.schema["place"].dataType.simpleString()
        )
        is_sampled |= (stratum == s) & (sort_key <= cutoff)
    return is_sampled


def sample_fraction(
    df: DataFrame, identity: Sequence[str], fraction: float = 1.0, seed: int = 42
) -> DataFrame:
    """Sample exactly `fraction` of the rows without replacement, rounding the count half to even.

    The `identity` columns must be unique and never null.
    """
    if fraction < 0:
        raise ValueError(f"The sample fraction cannot be negative: {fraction}")
    if fraction >= 1:
        return df

    def compute_quotas(sizes: Mapping[int, int]) -> dict[int, int]:
        return {s: round(Fraction(str(fraction)) * size) for s, size in sizes.items()}

    return df.filter(
        _build_sample_condition(
            df, lit(0), ticket(identity, seed, "sample"), identity, compute_quotas
        )
    )


def allocate_quotas(sizes: Mapping[int, int], fraction: float) -> dict[int, int]:
    """Allocate `fraction` of all rows, rounded up, across classes by the largest remainder method."""
    n_rows = sum(sizes.values())
    sample_size = math.ceil(Fraction(str(fraction)) * n_rows)
    quotas = {label: sample_size * size // n_rows for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(sample_size * sizes[label] % n_rows), label)
    )
    for label in labels_by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    identity: Sequence[str],
    label_column: str = "is_fraud",
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Return the labelled rows with a split_name of 'train' or 'test', preserving class proportions."""
    if not 0 < test_size < 1:
        raise ValueError(f"The test size must lie between 0 and 1: {test_size}")
    labelled = df.filter(is_labelled(label_column))
    is_test = _build_sample_condition(
        labelled,
        col(label_column),
        ticket(identity, seed, "split"),
        identity,
        lambda sizes: allocate_quotas(sizes, test_size),
    )
    return labelled.withColumn("split_name", when(is_test, TEST).otherwise(TRAIN))


def filter_legitimate(df: DataFrame, label_column: str = "is_fraud") -> DataFrame:
    """Return the legitimate rows, which train the anomaly detector on normal behaviour."""
    return df.filter(col(label_column) == LEGIT)


def take_random_sample(
    df: DataFrame, identity: Sequence[str], k: int, n: int, seed: int
) -> DataFrame:
    """Return the first `k` of the `n` rows in a seeded random order, numbered from 1 as draw_no.

    The scan keeps only rows with a hash below a cutoff, which has a margin of ten standard deviations.
    They are numbered within equal-width hash buckets, each offset by the row count of the preceding buckets.
    """
    cutoff = math.ceil(
        min(Fraction(k + 10 * math.isqrt(k) + 100, n), 1) * 2**TICKET_BITS
    )
    row_hash = ticket(identity, seed, "shuffle")
    bucket_id = floor_div(row_hash, cutoff // HEAD_SLICES + 1).cast("int")
    candidates = checkpoint(
        df.filter(row_hash < cutoff).withColumns(
            {"_ticket": row_hash, "_slice": bucket_id}
        )
    )

    sizes = dict(candidates.groupBy("_slice").count().collect())
    offsets = list(accumulate((sizes.get(i, 0) for i in range(HEAD_SLICES)), initial=0))
    if offsets[-1] < k:
        raise ValueError(
            f"The input has fewer than {n} rows, or the columns {list(identity)} do not identify them"
        )
    rank_in_bucket = row_number().over(
        Window.partitionBy("_slice").orderBy("_ticket", *identity)
    )
    numbered = candidates.withColumn(
        "draw_no", get(lit(offsets), "_slice") + rank_in_bucket
    )
    return numbered.filter(col("draw_no") <= k).drop("_ticket", "_slice")
