"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full hashes.

Each step processes only the duplicate candidates left by the previous step. Candidate groups are passed on
as a fixed-size bitmap, so no text is ever shuffled. Bitmap collisions produce false positives, which cost
extra work but do not affect the result.
"""

import hashlib
import string
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    shiftright,
    substring,
    translate,
    xxhash64,
)

from tillwatch.llm.corpus import deduplicate_by_id
from tillwatch.llm.tasks import stage, join_group_summary
from tillwatch.llm.texts import Texts, map_text_blocks, text_or_empty
from tillwatch.operators.joins import broadcast_if_small

# Stored as rows of (word index, 64-bit word), the bitmap takes at most 16 MB.
_BITMAP_BITS = 1 << 26


def normalised_sha256(text: Column | str = "text") -> Column:
    """Return the hex SHA-256 digest of the UTF-8 text after ASCII lowercasing."""

    def compute_digests(texts: Texts) -> pa.Array:
        content = texts.lowered().data
        return pa.array(
            [
                hashlib.sha256(content[begin:end]).hexdigest()
                for begin, end in pairwise(texts.offsets)
            ]
        )

    return map_text_blocks(compute_digests, text, "string")


def exact_duplicate_groups(
    docs: DataFrame, prefix_chars: int = 128, length_column: str | None = None
) -> DataFrame:
    """Group exact duplicates and return doc_id, keep_id, group_size and kept for each document.

    Texts are duplicates if they are identical after ASCII lowercasing. The largest doc_id in each group is kept.
    `length_column` optionally names a column of precomputed text lengths, so the first step can skip reading the text.

    Null text is treated as empty. Null and duplicate ids are resolved by `deduplicate_by_id`. Empty input
    returns no rows.
    """
    length = coalesce(length_column or octet_length("text"), lit(0))
    texts = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        length.alias("length"),
    )
    prefix = translate(
        substring("text", 1, prefix_chars),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )

    same_length = _filter_duplicate_candidates(texts, xxhash64("length"))
    same_prefix = _filter_duplicate_candidates(same_length, xxhash64("length", prefix))
    hashed = stage(
        same_prefix.select("doc_id", normalised_sha256().alias("digest")), "full-hashes"
    )
    groups = hashed.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    duplicates = join_group_summary(
        hashed, groups.filter("group_size > 1"), "digest", spread_by="doc_id"
    )

    keep_id = coalesce("keep_id", "doc_id")
    return texts.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Drop the duplicates found by `exact_duplicate_groups`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = stage(
        exact_duplicate_groups(docs).filter("NOT kept").select("doc_id"),
        "exact-duplicates",
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _filter_duplicate_candidates(texts: DataFrame, group_hash: Column) -> DataFrame:
    """Keep rows in groups with more than one member, plus a few false positives from bitmap collisions."""

    def locate_bit(hashes: Column) -> tuple[Column, Column]:
        position = pmod(hashes, lit(_BITMAP_BITS)).cast("int")
        return shiftright(position, 6), call_function(
            "shiftleft", lit(1).cast("long"), position % 64
        )

    candidate_groups = (
        texts.groupBy(group_hash.alias("group")).count().filter("count > 1")
    )
    word_idx, bit_mask = locate_bit(col("group"))
    bitmap = stage(
        candidate_groups.groupBy(word_idx.alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        ),
        "surviving-groups",
    )
    word_idx, bit_mask = locate_bit(group_hash)
    return texts.join(
        broadcast(bitmap),
        (word_idx == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0),
        "left_semi",
    )
