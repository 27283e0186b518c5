"""Near-duplicate clustering: SetSketch LSH, a maximum-likelihood similarity filter, then exact verification.

Candidate pairs are never materialised per bucket, and each task processes tiles of bounded size.

1. Deduplicate documents with identical shingle sets, keeping the smallest doc_id.
2. Hash each band of the remaining sketches to an LSH bucket. A bucket is resolved once all its members are
   in the same connected component.
3. Group unresolved buckets into neighbourhoods, keyed by their largest component, to avoid shuffling a text
   once per band.
4. Partition each neighbourhood into blocks and pair the blocks into tiles, skipping pairs where both belong
   to the largest component. Each task compares documents within a tile and returns component merges rather
   than matching pairs.

If this would need too many tiles, two linear-cost steps run first: documents with too many unique shingles
are pruned, and random tiles are processed until they stop reducing the remaining cost.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tillwatch.llm import setsketch
from tillwatch.llm.arrays import to_binary_array, from_binary_array, to_list_array
from tillwatch.llm.corpus import select_id_and_text, deduplicate_by_id
from tillwatch.llm.shingles import hash_shingles
from tillwatch.llm.similarity import SimilaritySettings, merge_components
from tillwatch.llm.tasks import stage, join_group_summary
from tillwatch.llm.texts import Texts, map_text_blocks, iter_text_blocks
from tillwatch.operators.joins import broadcast_if_small, lookup_join
from tillwatch.operators.networks import connected_components
from tillwatch.sources.tables import create_empty_df

BLOCK_BYTES = 2 << 20
# Per-document overhead added to the text size. This also bounds the number of documents per block.
_DOCUMENT_BYTES = 2048
# Tiling is within budget if the average replication factor of the candidates does not exceed this.
_AFFORDABLE_COPIES = 4


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near duplicates and return doc_id, n_shingles, component_id and kept for each document.

    component_id is the smallest doc_id in the connected component, and that document is the one kept. Null
    texts and texts without words have no shingles and match nothing. Null and duplicate ids are handled by
    `deduplicate_by_id`. Empty input returns no rows. `block_bytes` bounds the memory used per task.
    """
    shingle_counts, labels = _find_connected_components(
        deduplicate_by_id(docs), similarity, block_bytes
    )
    component = coalesce("component", "doc_id")
    return shingle_counts.join(labels, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the documents that `near_duplicate_groups` marks as kept, preserving all columns."""
    docs = deduplicate_by_id(docs)
    _, labels = _find_connected_components(docs, similarity, block_bytes)
    duplicate_ids = stage(
        labels.filter("doc_id != component").select("doc_id"), "near-duplicates"
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _find_connected_components(
    docs: DataFrame, similarity: SimilaritySettings, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return shingle counts for all documents and component labels for those linked to another document."""
    texts = select_id_and_text(docs)
    schema = "doc_id long, n_shingles long, set_digest binary, registers binary"
    sketches = stage(
        texts.mapInArrow(partial(_sketch_texts, similarity), schema), "sketches"
    )
    non_empty = sketches.filter("n_shingles > 0")
    digest_groups = non_empty.groupBy("set_digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    group_members = join_group_summary(
        non_empty, digest_groups.filter("copies > 1"), "set_digest", spread_by="doc_id"
    )
    duplicates = stage(
        group_members.filter("doc_id != original").select("doc_id", "original"),
        "equal-sets",
    )

    buckets = _find_lsh_candidates(
        non_empty.join(broadcast_if_small(duplicates), "doc_id", "left_anti"),
        similarity,
    )
    candidate_ids = broadcast_if_small(buckets.select("doc_id"))
    registers = sketches.select("doc_id", "n_shingles", "registers").join(
        candidate_ids, "doc_id"
    )
    candidates = (
        texts.join(candidate_ids, "doc_id")
        .join(registers, "doc_id")
        .join(buckets, "doc_id")
    )
    # Cap the weight at one block, since a text is never split across blocks.
    weight = least(octet_length("text") + _DOCUMENT_BYTES, lit(block_bytes))
    candidates = stage(candidates.withColumn("weight", weight), "candidates")

    labels = (
        _CandidateClusterer(candidates, similarity, block_bytes)
        .run()
        .select("doc_id", "component")
    )
    # The join key can be skewed: one original may account for a large share of all duplicates.
    duplicate_labels = lookup_join(
        duplicates, labels.toDF("original", "component"), "original", ["doc_id"], "left"
    )
    labels = labels.union(
        duplicate_labels.select("doc_id", coalesce("component", "original"))
    )
    return sketches.select("doc_id", "n_shingles"), labels


def _sketch_texts(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, texts in iter_text_blocks(batches):
        shingles = hash_shingles(texts, similarity.shingle_words)
        digests = [
            hashlib.sha256(shingles.elements[start:end]).digest()[:16]
            for start, end in pairwise(shingles.offsets)
        ]
        sketches = setsketch.sketch(shingles, similarity.registers)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": np.diff(shingles.offsets),
                "set_digest": digests,
                "registers": to_binary_array(
                    sketches.ravel(), similarity.registers * np.arange(len(texts) + 1)
                ),
            }
        )


def _find_lsh_candidates(
    sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the documents that share an LSH bucket, each with its shared buckets (at most one per band)."""
    band_bytes = similarity.band_registers * setsketch.REGISTER_DTYPE.itemsize
    banded = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    members = banded.select(bucket.alias("bucket"), "doc_id")
    shared_buckets = (
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    candidates = join_group_summary(
        members, shared_buckets, "bucket", spread_by="doc_id"
    )
    return stage(
        candidates.groupBy("doc_id").agg(collect_list("bucket").alias("buckets")),
        "buckets",
    )


class _CandidateClusterer:
    """Clusters candidates (doc_id, text, n_shingles, registers, buckets, weight) into connected components."""

    def __init__(
        self, candidates: DataFrame, similarity: SimilaritySettings, block_bytes: int
    ) -> None:
        self._candidates = candidates
        self._similarity = similarity
        self._block_bytes = block_bytes
        self._labels = create_empty_df(
            candidates.sparkSession, "doc_id long, component long, size long"
        )

    def run(self) -> DataFrame:
        """Label each document that has a match with the smallest doc_id in its component."""
        cost_budget = _AFFORDABLE_COPIES * (
            self._candidates.agg(F.sum("weight")).first()[0] or 0
        )
        members, cost = self._neighbourhoods()
        if cost > cost_budget:
            self._candidates = self._candidates.join(
                self._loners(members), "doc_id", "left_anti"
            )
        previous_cost, seeds = math.inf, count()
        while cost_budget < cost < 0.75 * previous_cost:
            self._link(_random_tiles(members, next(seeds)))
            previous_cost, (members, cost) = cost, self._neighbourhoods()
        if cost:
            self._link(_replicate_to_tiles(members))
        return self._labels

    def _neighbourhoods(self) -> tuple[DataFrame, int]:
        """Return the members of unresolved buckets by neighbourhood, and the total size of their tiles in bytes.

        A neighbourhood is keyed by its `home` component. Documents outside that component are assigned to
        blocks [0, outer_blocks), and documents inside it to [outer_blocks, blocks).
        """
        labelled = self._candidates.join(self._labels, "doc_id", "left").withColumns(
            {"component": coalesce("component", "doc_id"), "bucket": explode("buckets")}
        )
        largest_component = min_by(
            "component", struct(-coalesce("size", lit(1)), "component")
        )
        bucket_summary = labelled.groupBy("bucket").agg(
            largest_component.alias("home"),
            (F.min("component") < F.max("component")).alias("unsettled"),
        )
        members = join_group_summary(
            labelled,
            bucket_summary.filter("unsettled").drop("unsettled"),
            "bucket",
            "doc_id",
        )
        members = stage(
            members.select(
                "home", "doc_id", "component", "n_shingles", "weight"
            ).distinct(),
            "members",
        )

        def count_blocks(weight: Column) -> Column:
            return ceil(F.sum(weight) / self._block_bytes)

        is_inner = col("component") == col("home")
        n_outer, n_inner = (
            count_blocks(when(condition, col("weight")))
            for condition in (~is_inner, is_inner)
        )
        sizes = members.groupBy("home").agg(
            n_outer.alias("outer_blocks"),
            (n_outer + n_inner).alias("blocks"),
            F.min("n_shingles").alias("smallest_set"),
        )
        outer_blocks = col("outer_blocks")
        blocks = col("blocks")
        doc_hash = xxhash64("doc_id")
        inner_block = outer_blocks + pmod(doc_hash, blocks - outer_blocks)
        members = join_group_summary(members, sizes, "home", "doc_id").withColumns(
            {
                "block": when(is_inner, inner_block).otherwise(
                    pmod(doc_hash, outer_blocks)
                ),
                "tiles": when(is_inner, outer_blocks).otherwise(blocks - 1),
            }
        )
        return (
            members,
            members.agg(F.sum(col("weight").cast("double") * col("tiles"))).first()[0]
            or 0,
        )

    def _loners(self, members: DataFrame) -> DataFrame:
        """Return the ids of candidates with too many unique shingles to reach the similarity threshold.

        The Jaccard upper bound assumes a match that contains all of the document's non-unique shingles and is
        the smallest set in its neighbourhoods. This prunes the large buckets formed by pages that share only
        a template, and by heavily edited copies.
        """
        shingle_words, (numerator, denominator) = (
            self._similarity.shingle_words,
            self._similarity.ratio,
        )

        def to_shingle_lists(texts: Texts) -> pa.Array:
            elements, offsets = hash_shingles(texts, shingle_words)
            return to_list_array(elements.view(np.int64), offsets)

        unique_counts = (
            self._candidates.select(
                "doc_id",
                explode_outer(
                    map_text_blocks(to_shingle_lists, "text", "array<long>")
                ).alias("shingle"),
            )
            .groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
            .filter("holders = 1")
            .groupBy("doc_id")
            .count()
        )
        sizes = members.groupBy("doc_id", "n_shingles").agg(
            F.min("smallest_set").alias("smallest_set")
        )
        max_intersection = col("n_shingles") - col("count")
        min_union = col("count") + greatest(max_intersection, "smallest_set")
        singletons = unique_counts.join(sizes, "doc_id").filter(
            denominator * max_intersection < numerator * min_union
        )
        return stage(singletons.select("doc_id"), "loners")

    def _link(self, tiles: DataFrame) -> None:
        """Compare documents within tiles (home, first, second, doc_id, component) and merge matching components."""
        similarity = self._similarity

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            sketches = from_binary_array(tile["registers"], setsketch.REGISTER_DTYPE)[
                0
            ].reshape(len(tile), -1)
            before = tile["component"].to_numpy()
            after = merge_components(
                Texts.from_arrow(tile["text"]), sketches, before, similarity
            )
            return pa.table({"a": before[before != after], "b": after[before != after]})

        tile_groups = tiles.join(self._candidates, "doc_id").groupBy(
            "home", "first", "second"
        )
        existing_edges = self._labels.filter("doc_id != component").select(
            "doc_id", "component"
        )
        edges = stage(
            tile_groups.applyInArrow(find_tile_edges, "a long, b long").union(
                existing_edges
            ),
            "links",
        )
        nodes = connected_components(edges).toDF("doc_id", "root")
        components = nodes.groupBy("root").agg(
            F.min("doc_id").alias("component"), F.count("*").alias("size")
        )
        self._labels = stage(
            join_group_summary(nodes, components, "root", "doc_id").drop("root"),
            "components",
        )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to one tile per block that its own block must be compared with."""
    replicated = members.withColumn(
        "number", explode(sequence(lit(0), col("tiles") - 1))
    )
    other_block = col("number") + (col("number") >= col("block")).cast("int")
    first = least("block", other_block)
    second = greatest("block", other_block)
    return replicated.select(
        "home", first.alias("first"), second.alias("second"), "doc_id", "component"
    )


def _random_tiles(members: DataFrame, seed: int) -> DataFrame:
    """Assign each document to two random tiles in its largest neighbourhood, so that the tiles overlap."""
    largest_per_doc = members.groupBy("doc_id", "component").agg(
        F.max(struct("blocks", "home")).alias("largest")
    )
    replicated = largest_per_doc.withColumn("first", explode(lit([0, 1])))
    tile = pmod(
        xxhash64(lit(seed), "first", "doc_id"), ceil((col("largest.blocks") - 1) / 2)
    )
    return replicated.select(
        "largest.home", "first", tile.alias("second"), "doc_id", "component"
    )
