"""Write a corpus as shards of token ids, in training order.

1. Documents are sorted by a seeded hash and tokenised, with an end token appended to each. They form one token
   stream, where a global position is the token count of all preceding range partitions plus the local position.
2. The stream is split into fixed-length sequences. A Feistel permutation assigns each sequence a slot, so no task
   needs a lookup table.
3. A shard is a range of slots. Its document chunks are shuffled to one task, which writes the file sequentially.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from tillwatch.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ragged_range,
)
from tillwatch.llm.corpus import select_id_and_text
from tillwatch.llm.pretokens import ByteLevelBpe
from tillwatch.llm.shards import LAYOUT_FILE, ShardLayout, shard_name
from tillwatch.llm.tasks import create_file, stage, write_table
from tillwatch.llm.texts import Texts, block_slices, iter_text_blocks
from tillwatch.llm.token_counts import TokenEncoder
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.files import SharedPath
from tillwatch.sources.tables import create_empty_df

_INDEX = "slot long, shard string, byte_offset long, n_tokens long, crc32 long, doc_ids array<long>"
_PIECES = "shard int, slot long, position long, doc_id long, tokens binary"
# Maximum duplicates numbered per bucket, unless the square root of the largest group's size is greater.
_COPIES_PER_LOT = 1024


def write_training_shards(
    docs: DataFrame,
    bpe: ByteLevelBpe,
    folder: str,
    *,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    seed: int = 0,
    end_token: str = "<|endoftext|>",
    waves: int = 4,
) -> DataFrame:
    """Tokenise the full text of every row, write the shards to a new folder, and return their index.

    The index has one row per sequence: slot, shard, byte_offset, n_tokens excluding padding, the crc32 of
    its bytes, and the doc_ids it contains. The bytes depend on the rows and the seed, not on the cluster.
    Shards are written in up to `waves` passes, so only a fraction of the tokens is shuffled at a time.

    A null or empty text produces only an end token. Rows with a null or duplicate id are all written, and duplicate
    rows are positioned independently. An empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    output_path = SharedPath(docs.sparkSession, folder)
    if output_path.names():
        raise FileExistsError(f"{folder} is not empty")
    output_path.make_folder()

    end_id = bpe.special_ids[end_token]
    tokenise = partial(
        _tokenise, TokenEncoder.fit(docs, bpe), np.array(end_id, bpe.id_type)
    )
    schema = "range int, position long, n_tokens long, doc_id long, tokens binary"
    tokens_df = stage(
        _sort_by_seeded_hash(docs, seed).mapInArrow(tokenise, schema), "token-stream"
    )
    # Safe to collect: there is one row per shuffle partition.
    range_totals = tokens_df.groupBy("range").agg(F.sum("n_tokens")).collect()
    range_lengths = np.zeros(
        1 + max((range_id for range_id, _ in range_totals), default=0), np.int64
    )
    for range_id, n_tokens in range_totals:
        range_lengths[range_id] = n_tokens
    layout = ShardLayout(
        int(range_lengths.sum()),
        sequence_length,
        sequences_per_shard,
        bpe.id_type.str,
        end_id,
        seed,
    )

    index_df = create_empty_df(spark, _INDEX)
    for start_shard, stop_shard in pairwise(
        sorted({layout.n_shards * wave // waves for wave in range(waves + 1)})
    ):
        wave_index_df = (
            tokens_df.mapInArrow(
                partial(
                    _split_at_sequence_boundaries,
                    layout,
                    lengths_to_offsets(range_lengths),
                    range(start_shard, stop_shard),
                ),
                _PIECES,
            )
            .repartitionById(
                min(stop_shard - start_shard, get_shuffle_partitions(spark)), "shard"
            )
            .sortWithinPartitions("slot", "position")
            .mapInArrow(partial(_write_shards, layout, output_path.uri()), _INDEX)
        )
        index_df = index_df.union(
            write_table(
                wave_index_df, str(output_path / "index" / f"first_shard={start_shard}")
            )
        )
    (output_path / LAYOUT_FILE).remember(layout.to_json())
    return index_df


def _number_duplicates(texts: DataFrame) -> DataFrame:
    """Add a `copy` column that numbers identical (doc_id, text) rows from 1.

    Duplicates are counted before the shuffle and expanded again in buckets, spreading large groups across tasks.
    """
    max_group_size = texts.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 0
    if max_group_size <= 1:
        return texts.withColumn("copy", lit(1).cast("long"))
    bucket_size = max(_COPIES_PER_LOT, math.isqrt(max_group_size))
    counts_df = texts.groupBy("doc_id", "text").count()
    buckets_df = counts_df.withColumn(
        "first", explode(F.sequence(lit(1), "count", lit(bucket_size)))
    )
    if max_group_size > bucket_size:
        buckets_df = buckets_df.repartition(
            get_shuffle_partitions(texts.sparkSession), "doc_id", "text", "first"
        )
    last_copy = least(col("first") + bucket_size - 1, "count")
    return buckets_df.select(
        "doc_id", "text", explode(F.sequence("first", last_copy)).alias("copy")
    )


def _sort_by_seeded_hash(docs: DataFrame, seed: int) -> DataFrame:
    """Return (range, doc_id, text), range-partitioned and sorted by hash. Duplicates are numbered to hash differently."""
    numbered_df = _number_duplicates(select_id_and_text(docs))
    hashed_df = numbered_df.withColumn(
        "draw", xxhash64(lit(seed), "doc_id", "copy", "text")
    )
    sorted_df = hashed_df.repartitionByRange("draw").sortWithinPartitions(
        "draw", "doc_id", "copy"
    )
    return sorted_df.select(
        spark_partition_id().alias("range"),
        "doc_id",
        make_valid_utf8("text").alias("text"),
    )


def _tokenise(
    encoder: TokenEncoder, end_id: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    position = 0
    for block, texts in iter_text_blocks(batches):
        token_ids, offsets = from_binary_array(encoder.encode(texts), end_id.dtype)
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "range": block["range"],
                "position": position + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "doc_id": block["doc_id"],
                "tokens": to_binary_array(token_ids, offsets),
            }
        )
        position += len(token_ids)


def _split_at_sequence_boundaries(
    layout: ShardLayout,
    range_starts: np.ndarray,
    shards: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and yield the chunks that belong to `shards`."""
    sequence_length = layout.sequence_length
    bytes_per_token = np.dtype(layout.id_type).itemsize
    for block in (
        batch[row_slice]
        for batch in batches
        for row_slice in block_slices(batch["tokens"])
    ):
        doc_starts = (
            range_starts[block["range"].to_numpy()] + block["position"].to_numpy()
        )
        doc_ends = doc_starts + block["n_tokens"].to_numpy()
        chunk_counts = (
            (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
        )
        sequence_ids = ragged_range(doc_starts // sequence_length, chunk_counts)
        slots = layout.order.forward(sequence_ids)
        shard_ids = slots // layout.sequences_per_shard

        shard_mask = (shards.start <= shard_ids) & (shard_ids < shards.stop)
        doc_indices = lengths_to_segment_ids(chunk_counts)[shard_mask]
        sequence_ids = sequence_ids[shard_mask]
        chunk_starts = np.maximum(
            doc_starts[doc_indices], sequence_ids * sequence_length
        )
        chunk_ends = np.minimum(
            doc_ends[doc_indices], (sequence_ids + 1) * sequence_length
        )
        tokens = Texts.from_arrow(block["tokens"])
        chunk_tokens = tokens.extract(
            tokens.offsets[doc_indices]
            + bytes_per_token * (chunk_starts - doc_starts[doc_indices]),
            bytes_per_token * (chunk_ends - chunk_starts),
        )
        yield pa.record_batch(
            {
                "shard": shard_ids[shard_mask].astype(np.int32),
                "slot": slots[shard_mask],
                "position": chunk_starts,
                "doc_id": block["doc_id"].take(doc_indices),
                "tokens": chunk_tokens.to_arrow(),
            }
        )


def _write_shards(
    layout: ShardLayout, folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for shard_id, shard_chunks in groupby(chunks, itemgetter("shard")):
        with create_file(folder_uri, shard_name(shard_id)) as file:
            index_rows = [
                _write_sequence(layout, file, slot, slot_chunks)
                for slot, slot_chunks in groupby(shard_chunks, itemgetter("slot"))
            ]
        # Cast doc_ids explicitly, since Arrow cannot infer the type when all ids are null.
        batch = pa.RecordBatch.from_pylist(index_rows)
        yield batch.set_column(
            batch.num_columns - 1,
            "doc_ids",
            batch["doc_ids"].cast(pa.list_(pa.int64())),
        )


def _write_sequence(
    layout: ShardLayout, file: pa.NativeFile, slot: int, chunks: Iterable[dict]
) -> dict:
    """Append a padded sequence to its shard file and return its index row."""
    doc_ids, token_buffers = zip(
        *((chunk["doc_id"], chunk["tokens"]) for chunk in chunks)
    )
    tokens = np.frombuffer(b"".join(token_buffers), layout.id_type)
    sequence = np.full(layout.sequence_length, layout.end_id, layout.id_type)
    sequence[: len(tokens)] = tokens
    file.write(sequence)
    shard_id, slot_in_shard = divmod(slot, layout.sequences_per_shard)
    return {
        "slot": slot,
        "shard": shard_name(shard_id),
        "byte_offset": slot_in_shard * layout.stride,
        "n_tokens": len(tokens),
        "crc32": zlib.crc32(sequence),
        "doc_ids": doc_ids,
    }
