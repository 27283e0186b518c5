"""Tests for the Feistel permutation and the round trip between texts and training shards."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_corpus_df,
    generate_text,
)
from tests.support import settings
from tillwatch.llm import training_order
from tillwatch.llm.feistel import FeistelPermutation
from tillwatch.llm.shards import ShardLayout, read_sequences
from tillwatch.llm.training_order import write_training_shards

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *(generate_text(i, i) for i in range(100))]),
    (None, "no id"),
    *[(20, "again")] * 3,
]


def write(spark, bpe, output_dir, rows=ROWS, partitions=3, **options):
    docs_df = create_corpus_df(spark, rows, partitions)
    return write_training_shards(
        docs_df,
        bpe,
        str(output_dir),
        sequence_length=128,
        sequences_per_shard=100,
        **options,
    )


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))]


@pytest.fixture(scope="module")
def written(spark, bpe, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards")
    return shard_dir, index_by_id(write(spark, bpe, shard_dir), "slot")


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, key=-3)
    indices = np.arange(size)
    np.testing.assert_array_equal(np.sort(permutation.forward(indices)), indices)
    np.testing.assert_array_equal(
        permutation.backward(permutation.forward(indices)), indices
    )


def test_permutation_is_uniform_and_uncorrelated_over_large_range():
    slots, other_key_slots = (
        FeistelPermutation(10**12, key).forward(np.arange(10_000)) for key in (1, 2)
    )
    assert np.histogram(slots, 10, (0, 10**12))[0].min() > 850
    assert (
        abs(np.corrcoef(slots[:-1], slots[1:])[0, 1]) < 0.05
        and abs(np.corrcoef(slots, other_key_slots)[0, 1]) < 0.05
    )
    with pytest.raises(ValueError):
        FeistelPermutation(5, 0).forward(np.array([5]))


def test_inverting_permutation_recovers_all_documents(written, ids_of):
    shard_dir, _ = written
    layout = ShardLayout.load(str(shard_dir))
    sequences = np.array(list(read_sequences(str(shard_dir))))
    token_stream = sequences[
        layout.order.forward(np.arange(layout.n_sequences))
    ].ravel()
    assert (token_stream[layout.n_tokens :] == layout.end_id).all()
    encoded_docs = np.split(
        token_stream,
        np.flatnonzero(token_stream[: layout.n_tokens] == layout.end_id) + 1,
    )[:-1]
    assert Counter(tuple(ids[:-1]) for ids in encoded_docs) == Counter(
        tuple(ids_of(text)) for _, text in ROWS
    )


def test_index_covers_all_sequences_and_documents(written):
    shard_dir, index = written
    layout = ShardLayout.load(str(shard_dir))
    assert sorted(index) == list(range(layout.n_sequences))
    assert sum(row["n_tokens"] for row in index.values()) == layout.n_tokens
    assert {doc_id for row in index.values() for doc_id in row["doc_ids"]} == {
        doc_id for doc_id, _ in ROWS
    }
    for row in index.values():
        assert (
            zlib.crc32(
                (shard_dir / row["shard"]).read_bytes()[row["byte_offset"] :][
                    : layout.stride
                ]
            )
            == row["crc32"]
        )


@pytest.mark.parametrize("slot", [1, 100, 250, 10**6])
def test_reading_resumes_at_any_slot(written, slot):
    shard_dir, _ = written
    assert (
        b"".join(read_sequences(str(shard_dir), slot))
        == b"".join(read_shard_bytes(shard_dir))[256 * slot :]
    )


def test_shard_bytes_depend_on_seed_not_partitioning(
    spark, bpe, written, tmp_path, like_a_cluster
):
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        write(spark, bpe, tmp_path / "same", ROWS[::-1], partitions=7, waves=1)
    write(spark, bpe, tmp_path / "other", seed=1, waves=1)
    assert (
        read_shard_bytes(tmp_path / "same")
        == read_shard_bytes(written[0])
        != read_shard_bytes(tmp_path / "other")
    )


def test_duplicate_numbering_spreads_hot_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(training_order, "_COPIES_PER_LOT", 8)
    group_sizes = {
        (None, "hot"): 5003,
        (None, "other"): 1,
        (1, "twice"): 2,
        (2, "one full lot"): 70,
    }
    docs_df = create_corpus_df(spark, Counter(group_sizes).elements()).select(
        "doc_id", "text"
    )
    rows = (
        training_order._number_duplicates(docs_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row[:3] for row in rows) == {
        (*key, i + 1): 1 for key, size in group_sizes.items() for i in range(size)
    }
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def test_empty_input_writes_no_shards_and_output_is_not_overwritten(
    spark, bpe, tmp_path
):
    assert write(spark, bpe, tmp_path, []).isEmpty() and not list(
        read_sequences(str(tmp_path))
    )
    with pytest.raises(FileExistsError):
        write(spark, bpe, tmp_path)
