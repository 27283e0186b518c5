"""Mix data sources according to target weights, where a document may belong to several sources.

Document sizes are summed by pattern (the document's set of sources), and a min-cost flow over those totals sets
each source's allocation from each pattern. A pattern's documents are then concatenated in a seeded order, once per
epoch, and the sources get consecutive ranges of that sequence. Each copy is assigned to the range containing its midpoint.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tillwatch.llm.corpus import deduplicate_by_id
from tillwatch.llm.quotas import (
    Pattern,
    Source,
    allocate_capped_targets,
    min_cost_max_flow,
)
from tillwatch.llm.tasks import stage
from tillwatch.llm.texts import word_count
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.operators.ordering import (
    with_cumulative_aggregates,
    sort_into_ranges,
    total,
)
from tillwatch.sources.tables import create_small_df

_ALLOCATION_SCHEMA = "pattern array<string>, length long, source string, source_size long, target double, begin long, end long"


@dataclass(frozen=True)
class MixSettings:
    """Configuration for a data mix.

    `weights` maps sources to weights, or is a callable that builds that mapping from the corpus's sources. The
    target size is `share` times the corpus word count, and no document is sampled more than `max_epochs` times.
    """

    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    )
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def round_robin_weights(
    *weights: float,
) -> Callable[[Sequence[Source]], dict[Source, float]]:
    """Return a function that assigns the weights round-robin to sources sorted by code point, nulls last."""
    return lambda sources: dict(
        zip(sorted(sources, key=_source_sort_key), cycle(weights))
    )


def plan_mix(
    docs: DataFrame,
    settings: MixSettings,
    source_column: str = "source",
    max_patterns: int = 200_000,
) -> DataFrame:
    """Build the sampling plan, with one row per document and source that it belongs to.

    The columns are doc_id, source, size (the document's word count), source_size, target (the source's, in words),
    copies and taken (copies times size). Documents are never split, so a source misses its target by at most
    one document per pattern. A larger shortfall occurs only when documents shared with other sources are exhausted.
    The result is deterministic for a given seed, regardless of partitioning.

    `source_column` holds a single source or an array of sources. Null is a separate source, which also covers null
    and empty arrays. Null texts and texts without words are never sampled. Null and duplicate ids are resolved by
    `deduplicate_by_id`. Empty input returns no rows. Raises ValueError if there are more than `max_patterns`
    distinct patterns, because the flow is solved on the driver.
    """
    sources = col(source_column)
    if isinstance(docs.schema[source_column].dataType, ArrayType):
        pattern = when(
            F.size(sources) > 0, sort_array(array_distinct(sources))
        ).otherwise(array(lit(None)))
    else:
        pattern = array(sources)
    doc_sizes = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"),
        pattern.cast("array<string>").alias("pattern"),
        word_count().alias("size"),
    )
    doc_sizes = stage(doc_sizes, "document-sizes")

    totals = (
        doc_sizes.groupBy("pattern")
        .agg(F.sum("size"))
        .orderBy("pattern")
        .take(max_patterns + 1)
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"The documents have more than max_patterns={max_patterns} patterns of sources"
        )
    source_ranges = list(
        _allocate_source_ranges(
            {tuple(pattern): size for pattern, size in totals}, settings
        )
    )
    source_ranges = create_small_df(
        docs.sparkSession, StructType.fromDDL(_ALLOCATION_SCHEMA), source_ranges
    )

    sorted_docs = sort_into_ranges(
        doc_sizes,
        [xxhash64(lit(settings.seed), "doc_id"), "doc_id"],
        within=["pattern"],
    )
    docs_with_ranges = with_cumulative_aggregates(
        sorted_docs, running={"reach": total("size")}
    ).join(broadcast(source_ranges), "pattern")
    midpoint = col("reach") - ceil(col("size") / 2)
    midpoints = transform(
        sequence(lit(0), lit(settings.max_epochs - 1)),
        lambda epoch: midpoint + epoch * col("length"),
    )
    midpoints_in_range = F.filter(
        midpoints,
        lambda offset: (col("size") > 0)
        & (col("begin") <= offset)
        & (offset < col("end")),
    )
    return docs_with_ranges.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.size(midpoints_in_range).alias("copies"),
    ).withColumn("taken", col("copies") * col("size"))


def mix_sources(
    docs: DataFrame, settings: MixSettings, source_column: str = "source"
) -> DataFrame:
    """Return each document as many times as `plan_mix` samples it, preserving all columns."""
    docs = deduplicate_by_id(docs)
    plan = plan_mix(docs, settings, source_column).filter("copies > 0")
    sampled_ids = stage(
        plan.select(explode(array_repeat("doc_id", "copies")).alias("doc_id")), "mix"
    )
    return docs.join(
        broadcast_if_small(sampled_ids), docs["doc_id"] == sampled_ids["doc_id"]
    ).select(docs["*"])


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _allocate_source_ranges(
    capacities: Mapping[Pattern, int], settings: MixSettings
) -> Iterator[dict]:
    """Yield the range of word offsets allocated to each source within each pattern."""
    source_sizes = Counter()
    for pattern, capacity in capacities.items():
        source_sizes.update(dict.fromkeys(pattern, capacity))
    weights = (
        settings.weights(list(source_sizes))
        if callable(settings.weights)
        else settings.weights
    )
    targets = allocate_capped_targets(
        source_sizes,
        weights,
        settings.share * sum(capacities.values()),
        settings.max_epochs,
    )
    flows = min_cost_max_flow(
        capacities,
        {source: round(target) for source, target in targets.items()},
        settings.max_epochs,
    )

    for pattern, capacity in capacities.items():
        end = 0
        for source in pattern:
            begin = end
            end = end + flows.get(source, {}).get(pattern, 0)
            source_fields = {
                "source": source,
                "source_size": source_sizes[source],
                "target": targets[source],
            }
            yield {
                "pattern": pattern,
                "length": capacity,
                "begin": begin,
                "end": end,
            } | source_fields
