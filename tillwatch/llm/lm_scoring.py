"""Document scoring with a maximum-entropy language model trained on the corpus.

    P(word | context) = P(symbol | context) * (word count + 1) / (symbol mass)

The first factor is the `MaxentModel`. The second comes from the exact counts in the `Vocabulary`, so every
word in the training data gets its own probability, regardless of vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import log10
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tillwatch.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    reduce_segments,
    run_offsets,
)
from tillwatch.llm.corpus import select_id_and_text
from tillwatch.llm.maxent import BRANCHES, GradientAscent, MaxentModel, RowCounts
from tillwatch.llm.tasks import (
    CachedBroadcast,
    create_file,
    open_file,
    releasing_shuffles,
    stage,
)
from tillwatch.llm.texts import Texts, block_slices, map_text_blocks, iter_text_blocks
from tillwatch.llm.vocabulary import CommonWords, Tokens, Vocabulary
from tillwatch.operators.joins import hot_keys, salted_join
from tillwatch.scratch import scratch_folder
from tillwatch.sources.files import SharedPath

# Gradients are aggregated in ranges of this many weight rows, with one task per range.
_ROWS_PER_RANGE = 1 << 11
_ROW_COUNTS_DTYPE = np.dtype([("row", "<i4"), ("counts", "<f4", (2, BRANCHES))])
# A task's gradient is as large as the model, so each task should process at least this many tokens.
_TOKENS_PER_GRADIENT = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. Its vocabulary is stored as a table in the cluster's checkpoint directory."""

    vocabulary: Vocabulary
    model: MaxentModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        steps: int = 8,
        hash_bits: int = 17,
        common_words: int = 1 << 19,
    ) -> Self:
        """Train on every token of every row, in one epoch of `steps` synchronous gradient updates.

        Rows are assigned to steps by a hash of their text. In each step, tasks compute partial gradients,
        which are shuffled and summed by weight range. The model has 2 ** `hash_bits` rows of 16 weights.
        At most `common_words` word counts are broadcast; the rest are looked up with a join.

        Null text is treated as empty and yields a single end token. Duplicate rows all count, and ids are ignored.
        """
        vocabulary = Vocabulary.count(docs, common_words)
        symbols = map_text_blocks(
            partial(_encode_symbols, vocabulary.common), "text", "binary"
        )
        step_col = pmod(xxhash64("text"), lit(steps))
        batches = stage(
            docs.select(symbols.alias("symbols"), step_col.alias("step")),
            "symbols",
            ["step"],
        )

        model = MaxentModel(vocabulary.masses, hash_bits)
        optimizer = GradientAscent(model)
        n_tasks = max(1, vocabulary.n_tokens // (steps * _TOKENS_PER_GRADIENT))
        for step in range(steps):
            optimizer.step(
                _aggregate_gradient(
                    batches.filter(col("step") == step).coalesce(n_tasks), model
                )
            )
        return cls(vocabulary, model)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known, base_score and score for each row of `docs`.

        n_known counts the tokens seen in training. score is the model's log10 probability of the whole text,
        including the end token. base_score is the same under an add-one smoothed unigram baseline with the same counts.
        Null text is treated as empty. Rows with null or duplicate ids are scored like any other.
        """
        vocabulary = self.vocabulary
        score_texts = partial(
            _score_texts,
            vocabulary.common,
            CachedBroadcast(docs.sparkSession, self.model),
            vocabulary.masses,
        )
        schema = "doc_id long, n_tokens long, n_common long, count_logs double, symbol_logs double, rare array<binary>"
        scored = stage(
            select_id_and_text(docs)
            .mapInArrow(score_texts, schema)
            .withColumn("row", monotonically_increasing_id()),
            "lm-scores",
        )
        rare_words = scored.select("row", explode("rare").alias("word"))
        rare_word_stats = (
            # Salt the join to handle skew: a word that was rare in training may appear in most of these texts.
            salted_join(
                rare_words,
                vocabulary.counts,
                "word",
                hot_keys(rare_words, "word"),
                spread_by=["row"],
            ).groupBy("row")
            # Sum as decimals so that the result does not depend on row order.
            .agg(
                count("*").alias("seen"),
                F.sum(F.log10(col("count") + 1).cast("decimal(17,15)")).alias("logs"),
            )
        )
        log_count_sum = col("count_logs") + coalesce(
            col("logs").cast("double"), lit(0.0)
        )
        log_unigram_mass = log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
        return scored.join(rare_word_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_common") + coalesce("seen", lit(0))).alias("n_known"),
            (log_count_sum - col("n_tokens") * log_unigram_mass).alias("base_score"),
            (log_count_sum + col("symbol_logs")).alias("score"),
        )


def _encode_symbols(common: CachedBroadcast[CommonWords], texts: Texts) -> pa.Array:
    tokens = Tokens.of(texts)
    symbols, _ = common.get().look_up(tokens.words)
    return to_binary_array(symbols[tokens.numbers], tokens.offsets)


def _aggregate_gradient(
    sequences: DataFrame, model: MaxentModel
) -> Iterator[RowCounts]:
    """Yield the observed and expected counts summed over all sequences, one weight range at a time.

    Tasks write their sums to the checkpoint directory. Collecting them would hold several copies of the gradient in memory.
    """
    spark = sequences.sparkSession
    folder = SharedPath(spark, scratch_folder(spark, "gradient"))
    folder.make_folder()
    folder_uri = folder.uri()
    broadcast_model = CachedBroadcast(spark, model)

    def write_range(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        name = f"range-{key[0].as_py()}"
        with create_file(folder_uri, name) as file:
            file.write(_sum_range_counts(batches).tobytes())
        yield pa.record_batch({"name": [name]})

    partial_counts = sequences.mapInArrow(
        partial(_compute_gradient_counts, broadcast_model), "range long, counts binary"
    )
    with releasing_shuffles(spark):
        range_files = (
            partial_counts.groupBy("range")
            .applyInArrow(write_range, "name string")
            .collect()
        )
    broadcast_model.release()
    for (name,) in range_files:
        with open_file(f"{folder_uri}/{name}") as file:
            records = np.frombuffer(file.read(), _ROW_COUNTS_DTYPE)
        yield RowCounts(
            records["row"], records["counts"][:, 0], records["counts"][:, 1]
        )


def _compute_gradient_counts(
    model: CachedBroadcast[MaxentModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the observed and expected counts for the weight rows used by one partition's sequences."""
    observed, expected = counts = np.zeros((2, *model.get().weights.shape), np.float32)
    # float32 loses increments of 1 from 2 ** 24 on, so count each block separately and then add it to the totals.
    totals = np.zeros(counts.shape, np.float32)
    for batch in batches:
        for block_slice in block_slices(batch["symbols"]):
            model.get().add_counts(
                *from_binary_array(batch["symbols"][block_slice], np.uint16),
                observed,
                expected,
            )
            totals += counts
            counts.fill(0)

    active_rows = np.flatnonzero(totals[0].any(axis=1))
    for begin, end in pairwise(run_offsets(active_rows // _ROWS_PER_RANGE)):
        rows = active_rows[begin:end]
        records = np.empty(end - begin, _ROW_COUNTS_DTYPE)
        records["row"], records["counts"] = rows, totals.take(rows, axis=1).swapaxes(
            0, 1
        )
        yield pa.record_batch(
            {"range": rows[:1] // _ROWS_PER_RANGE, "counts": [records.tobytes()]}
        )


def _sum_range_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    totals = np.zeros((_ROWS_PER_RANGE, 2, BRANCHES))
    rows = np.full(_ROWS_PER_RANGE, -1)
    for batch in batches:
        for partial_counts in batch["counts"]:
            records = np.frombuffer(partial_counts.as_buffer(), _ROW_COUNTS_DTYPE)
            totals[records["row"] % _ROWS_PER_RANGE] += records["counts"]
            rows[records["row"] % _ROWS_PER_RANGE] = records["row"]
    records = np.empty((rows >= 0).sum(), _ROW_COUNTS_DTYPE)
    records["row"], records["counts"] = rows[rows >= 0], totals[rows >= 0]
    return records


def _score_texts(
    common: CachedBroadcast[CommonWords],
    model: CachedBroadcast[MaxentModel],
    masses: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute all score components except the rare-word counts, and emit the rare words for a later join."""
    log_masses = np.log10(np.maximum(masses, 1))
    for block, texts in iter_text_blocks(batches):
        words, word_ids, offsets = Tokens.of(texts)
        symbols, counts = common.get().look_up(words)
        symbol_log_probs = model.get().log10_probabilities(symbols[word_ids], offsets)
        rare_positions = np.flatnonzero((counts == 0)[word_ids])
        rare_offsets = np.searchsorted(rare_positions, offsets)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_common": np.diff(offsets - rare_offsets),
                "count_logs": reduce_segments(
                    np.add, np.log10(counts + 1)[word_ids], offsets
                ),
                "symbol_logs": symbol_log_probs
                - reduce_segments(np.add, log_masses[symbols][word_ids], offsets),
                "rare": to_list_array(
                    words.take(word_ids[rare_positions]), rare_offsets
                ),
            }
        )
