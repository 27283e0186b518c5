"""Exact substring deduplication across documents, using a partitioned suffix array.

1. Shuffle the anchor of each run of windows to a bucket, without its text. Runs whose anchor occurs only
   once cannot be duplicates, so most of the corpus never needs sorting.
2. Shuffle the remaining runs with their text. Each bucket is one partition of the suffix array: its suffixes
   are sorted up to the window length, and equal suffixes from later documents are marked as duplicates.
3. Join the duplicate runs back to their documents and remove the bytes they cover.

Very frequent passages do not cause bucket skew. In step 1, each task pre-aggregates its anchors and sends
each to its bucket once. In step 2, each task sorts and deduplicates windows with a frequent anchor locally,
then partitions the remaining ones by a hash of the whole window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    make_valid_utf8,
    octet_length,
    shiftleft,
)

from tillwatch.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    mix,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ragged_range,
    reduce_segments,
    run_offsets,
    slices_by_size,
)
from tillwatch.llm.corpus import select_id_and_text, deduplicate_by_id
from tillwatch.llm.key_index import KeyIndex
from tillwatch.llm.suffix_sort import SHALLOW_BYTES, suffix_ranks
from tillwatch.llm.tasks import CachedBroadcast, collect_most_frequent, stage
from tillwatch.llm.texts import Texts, iter_text_blocks
from tillwatch.llm.windows import Runs, split_runs_by_anchor

# Shuffle record for a run of windows. `key` is the part of its anchor that the bucket ID does not imply.
_RUN_FIELDS = [("key", "<u4"), ("count", "u1"), ("start", "<u4"), ("doc_id", "<i8")]
_RUN_DTYPE = np.dtype(_RUN_FIELDS)
# `copies` holds an anchor's map-side count on one of its occurrences, and is 0 on the others.
_ANCHOR_OCCURRENCE_DTYPE = np.dtype([*_RUN_FIELDS, ("copies", "<u4")])

_BLOCK_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20
_WINDOWS_PER_BUCKET = 2 << 20
_WINDOWS_PER_SORT = 1 << 15
# Caps the broadcast size. An omitted anchor is sorted in a single bucket, which gives the same result.
_MAX_FREQUENT_ANCHORS = 1 << 20


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, skew_threshold: int = 1024
) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-byte substring also found in a document with a smaller doc_id.

    Texts are compared as raw UTF-8 bytes, without normalization. Matches never span document boundaries, and
    repeats within a single document are kept. The result has one row per document:

    - doc_id, and n_bytes: the size of the input text;
    - removed: the maximal removed byte ranges, as half-open (start, end) intervals;
    - kept: the remaining bytes, and text: those bytes as a string, with U+FFFD for a truncated character.

    Null text is treated as empty, and text shorter than `min_bytes` is left intact. Null and duplicate IDs are
    handled by `deduplicate_by_id`. Empty input returns no rows. Anchors with at least `skew_threshold` runs
    are spread across buckets; this setting never changes the result.
    """
    if min_bytes < SHALLOW_BYTES:
        raise ValueError(f"min_bytes must be at least {SHALLOW_BYTES}")
    spark = docs.sparkSession
    texts = select_id_and_text(deduplicate_by_id(docs))
    # Each text block emits one row per bucket, so use no more buckets than the data needs.
    min_buckets = spark.sparkContext.defaultParallelism

    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    anchor_buckets = max(min_buckets, text_bytes // _TEXT_BYTES_PER_BUCKET)
    candidate_runs = stage(
        texts.withColumn("start", lit(0))
        .mapInArrow(
            partial(_emit_anchors, min_bytes, anchor_buckets),
            "bucket long, sightings binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            _find_shared_anchor_runs,
            "doc_id long, start int, count int, anchor long, copies long",
        ),
        "suspect-runs",
    )
    sort_buckets = max(
        min_buckets,
        (candidate_runs.agg(F.sum("count")).first()[0] or 0) // _WINDOWS_PER_BUCKET,
    )
    frequent = CachedBroadcast(
        spark, _index_frequent_anchors(candidate_runs, skew_threshold)
    )

    def sort_bucket(bucket: pa.Table) -> pa.Table:
        return _find_duplicate_runs(bucket, min_bytes)

    candidate_docs = texts.join(_pack_runs_by_document(candidate_runs), "doc_id")
    passages = candidate_docs.mapInArrow(
        partial(_extract_passages, min_bytes), "doc_id long, start long, text binary"
    )
    emit_windows = partial(
        _emit_windows, min_bytes, anchor_buckets, sort_buckets, frequent
    )
    duplicate_runs = stage(
        stage(passages, "suspect-passages")
        .mapInArrow(emit_windows, "bucket long, runs binary, text binary")
        .groupBy("bucket")
        .applyInArrow(sort_bucket, "doc_id long, start int, count int"),
        "repeated-runs",
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return (
        texts.join(_pack_runs_by_document(duplicate_runs), "doc_id", "left")
        .mapInArrow(partial(_remove_duplicate_spans, min_bytes), schema)
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
    )


def _index_frequent_anchors(candidate_runs: DataFrame, skew_threshold: int) -> KeyIndex:
    frequent = candidate_runs.filter(col("copies") >= skew_threshold).select(
        "anchor", "copies"
    )
    anchors = collect_most_frequent(frequent, "copies", _MAX_FREQUENT_ANCHORS)["anchor"]
    return KeyIndex.of(anchors.to_numpy().astype(np.uint64)[:, None])


def _pack_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's runs, packed as (start << 32) + count. The list size is bounded by the text length."""
    packed = shiftleft(col("start").cast("long"), 32) + col("count")
    # Runs are laid out by anchor, so map-side aggregation would have nothing to combine before the shuffle.
    runs = runs.select("doc_id", packed.alias("run")).repartition("doc_id")
    return runs.groupBy("doc_id").agg(collect_list("run").alias("runs"))


def _unpack_runs(run_lists: pa.ListArray) -> Runs:
    packed = run_lists.flatten().to_numpy()
    return Runs(
        lengths_to_segment_ids(run_lists.value_lengths().fill_null(0).to_numpy()),
        packed >> 32,
        packed & 0xFFFFFFFF,
    )


def _build_run_records(
    dtype: np.dtype, runs: Runs, block: pa.RecordBatch, keys: np.ndarray
) -> np.ndarray:
    """Build records with document-relative starts for the runs in a block of passages (doc_id, start)."""
    records = np.zeros(len(keys), dtype)
    records["key"], records["doc_id"] = keys, block["doc_id"].to_numpy()[runs.owners]
    records["start"], records["count"] = (
        block["start"].to_numpy()[runs.owners] + runs.starts,
        runs.counts,
    )
    return records


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> 32) % buckets


def _passthrough_bucket(records: np.ndarray, buckets: int) -> np.ndarray:
    """Assign pass-through records to buckets by hashing their document ID and position."""
    return _hash_to_bucket(
        mix(mix(records["doc_id"]) + (records["start"] >> 10)), buckets
    )


def _group_by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort items by bucket, the group offsets, and each group's bucket ID."""
    sort_keys = np.sort((buckets.astype(np.int64) << 32) + np.arange(len(buckets)))
    offsets = run_offsets(sort_keys >> 32)
    return sort_keys & 0xFFFFFFFF, offsets, sort_keys[offsets[:-1]] >> 32


def _emit_anchors(
    length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, texts in iter_text_blocks(batches, _BLOCK_BYTES):
        runs, anchors = split_runs_by_anchor(
            texts, Runs.all_windows(texts, length), length
        )
        occurrences = _build_run_records(_ANCHOR_OCCURRENCE_DTYPE, runs, block, anchors)
        anchor_order = np.argsort(anchors)
        anchor_offsets = run_offsets(anchors[anchor_order])
        occurrences["copies"][anchor_order[anchor_offsets[:-1]]] = np.diff(
            anchor_offsets
        )

        target_buckets = np.where(
            occurrences["copies"],
            _hash_to_bucket(anchors, buckets),
            _passthrough_bucket(occurrences, buckets),
        )
        order, offsets, bucket_ids = _group_by_bucket(target_buckets)
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "sightings": to_binary_array(occurrences.take(order), offsets),
            }
        )


def _run_columns(records: np.ndarray) -> dict[str, np.ndarray]:
    dtypes = {"doc_id": np.int64, "start": np.int32, "count": np.int32}
    return {name: records[name].astype(dtype) for name, dtype in dtypes.items()}


def _find_shared_anchor_runs(bucket: pa.Table) -> pa.Table:
    """Return runs whose anchor occurs more than once. One run per anchor carries the anchor and its total count."""
    occurrences, _ = from_binary_array(bucket["sightings"], _ANCHOR_OCCURRENCE_DTYPE)
    counted_indices = np.flatnonzero(occurrences["copies"])
    counted_indices = counted_indices[np.argsort(occurrences["key"][counted_indices])]
    anchor_offsets = run_offsets(occurrences["key"][counted_indices])
    anchor_counts = reduce_segments(
        np.add, occurrences["copies"][counted_indices].astype(np.int64), anchor_offsets
    )

    is_shared = np.ones(len(occurrences), bool)
    copies = np.zeros(len(occurrences), np.int64)
    is_shared[counted_indices] = np.repeat(anchor_counts > 1, np.diff(anchor_offsets))
    copies[counted_indices[anchor_offsets[:-1]]] = anchor_counts
    shared_runs = occurrences.compress(is_shared)
    copies = copies[is_shared]
    anchors = (bucket["bucket"][0].as_py() << 32) + shared_runs["key"].astype(np.int64)
    anchor_columns = {
        "anchor": pa.array(anchors, mask=copies == 0),
        "copies": pa.array(copies, mask=copies == 0),
    }
    return pa.table(_run_columns(shared_runs) | anchor_columns)


def _extract_passages(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, texts in iter_text_blocks(batches):
        passages = _unpack_runs(block["runs"]).merged().covered(length)
        doc_ids = block["doc_id"].take(passages.owners)
        content = passages.content(texts)
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": passages.starts, "text": content.to_arrow()}
        )


def _emit_windows(
    length: int,
    anchor_buckets: int,
    buckets: int,
    frequent: CachedBroadcast[KeyIndex],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield runs and their text grouped by bucket, omitting the text for known duplicates."""
    for block, texts in iter_text_blocks(batches, _BLOCK_BYTES):
        doc_ids = block["doc_id"].to_numpy()
        runs, anchors = split_runs_by_anchor(
            texts, Runs.all_windows(texts, length), length
        )
        anchor_ids = (_hash_to_bucket(anchors, anchor_buckets) << 32) + anchors.astype(
            np.uint32
        )
        is_frequent = frequent.get().find(anchor_ids[:, None]) >= 0
        first_windows, duplicate_runs = _split_first_and_duplicate_windows(
            texts, doc_ids, runs.take(is_frequent), anchors[is_frequent], length
        )
        hashes = texts.hashes(
            texts.offsets[first_windows.owners] + first_windows.starts,
            first_windows.covered(length).counts,
        )
        unsorted_runs = Runs.joined([runs.take(~is_frequent), first_windows])
        yield _build_batch_with_text(
            texts,
            block,
            unsorted_runs,
            np.append(anchors[~is_frequent], hashes),
            length,
            buckets,
        )
        yield _build_batch_without_text(block, duplicate_runs, buckets)


def _build_batch_with_text(
    texts: Texts,
    block: pa.RecordBatch,
    runs: Runs,
    hashes: np.ndarray,
    length: int,
    buckets: int,
) -> pa.RecordBatch:
    order, offsets, bucket_ids = _group_by_bucket(_hash_to_bucket(hashes, buckets))
    runs = runs.take(order)
    records = _build_run_records(_RUN_DTYPE, runs, block, hashes[order])
    content = runs.covered(length).content(texts)
    text = to_binary_array(content.data, content.offsets[offsets])
    return pa.record_batch(
        {"bucket": bucket_ids, "runs": to_binary_array(records, offsets), "text": text}
    )


def _build_batch_without_text(
    block: pa.RecordBatch, runs: Runs, buckets: int
) -> pa.RecordBatch:
    runs = runs.split(np.iinfo(_RUN_DTYPE["count"]).max)
    records = _build_run_records(
        _RUN_DTYPE, runs, block, np.zeros(len(runs.starts), np.uint32)
    )
    order, offsets, bucket_ids = _group_by_bucket(_passthrough_bucket(records, buckets))
    null_text = pa.nulls(len(bucket_ids), pa.binary())
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "runs": to_binary_array(records.take(order), offsets),
            "text": null_text,
        }
    )


def _sort_windows(
    texts: Texts, doc_ids: np.ndarray, runs: Runs, keys: np.ndarray, length: int
) -> Iterator[tuple[Runs, np.ndarray]]:
    """Rank windows in chunks that never split a key. Yield them with a mask of those found in an earlier document."""
    key_order = np.argsort(keys)
    runs = runs.take(key_order)
    key_offsets = run_offsets(keys[key_order])
    windows_per_key = reduce_segments(np.add, runs.counts, key_offsets)
    for chunk in slices_by_size(windows_per_key, _WINDOWS_PER_SORT):
        text_indices, starts, counts = runs.take(
            slice(key_offsets[chunk.start], key_offsets[chunk.stop])
        )
        text_indices = np.repeat(text_indices, counts)
        starts = ragged_range(starts, counts)
        ranks = suffix_ranks(
            texts,
            texts.offsets[text_indices] + starts,
            lengths_to_segment_ids(windows_per_key[chunk]),
            length,
        )
        min_doc_ids = np.full(len(ranks), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, ranks, doc_ids[text_indices])
        yield Runs(text_indices, starts, np.ones_like(starts)), min_doc_ids[
            ranks
        ] < doc_ids[text_indices]


def _split_first_and_duplicate_windows(
    texts: Texts, doc_ids: np.ndarray, runs: Runs, keys: np.ndarray, length: int
) -> tuple[Runs, Runs]:
    """Return the individual windows not found in an earlier document of this block, and merged runs of the rest."""
    chunks = list(_sort_windows(texts, doc_ids, runs, keys, length))
    first_windows = Runs.joined(
        windows.take(~is_duplicate) for windows, is_duplicate in chunks
    )
    return (
        first_windows,
        Runs.joined(
            windows.take(is_duplicate).merged() for windows, is_duplicate in chunks
        ).merged(),
    )


def _find_duplicate_runs(bucket: pa.Table, length: int) -> pa.Table:
    """Return the runs of windows in a bucket that also occur in an earlier document."""
    known_duplicates = bucket.filter(bucket["text"].is_null())
    unsorted_runs = bucket.drop_null()
    duplicate_tables = [
        pa.table(
            _run_columns(from_binary_array(known_duplicates["runs"], _RUN_DTYPE)[0])
        )
    ]

    records, _ = from_binary_array(unsorted_runs["runs"], _RUN_DTYPE)
    content, _ = from_binary_array(unsorted_runs["text"], np.uint8)
    texts = Texts(content, lengths_to_offsets(records["count"] + np.int64(length - 1)))
    doc_ids = records["doc_id"].copy()
    for windows, is_duplicate in _sort_windows(
        texts, doc_ids, Runs.all_windows(texts, length), records["key"], length
    ):
        duplicate_runs = windows.take(is_duplicate).merged()
        duplicates = records.take(duplicate_runs.owners)
        duplicates["start"], duplicates["count"] = (
            duplicates["start"] + duplicate_runs.starts,
            duplicate_runs.counts,
        )
        duplicate_tables.append(pa.table(_run_columns(duplicates)))
    return pa.concat_tables(duplicate_tables).combine_chunks()


def _remove_duplicate_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, texts in iter_text_blocks(batches):
        text_indices, starts, counts = (
            _unpack_runs(block["runs"]).covered(length).merged()
        )
        span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        spans = pa.StructArray.from_arrays([starts, starts + counts], ["start", "end"])
        kept_bytes = np.delete(
            texts.data, ragged_range(texts.offsets[text_indices] + starts, counts)
        )
        kept_offsets = lengths_to_offsets(
            texts.lengths - reduce_segments(np.add, counts, span_offsets)
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": texts.lengths,
                "removed": to_list_array(spans, span_offsets),
                "kept": to_binary_array(kept_bytes, kept_offsets),
            }
        )
