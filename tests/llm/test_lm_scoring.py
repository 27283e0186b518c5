"""Test the language model's normalization, gradient, token counts and improvement on held-out texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_corpus_df,
    generate_text,
    words_of,
)
from tests.support import get_query_plan, records, read_stored_rows
from tillwatch.llm import queries
from tillwatch.llm.lm_scoring import LanguageModel
from tillwatch.llm.maxent import SYMBOLS, MaxentModel


@pytest.fixture
def random_model():
    rng = np.random.default_rng(0)
    model = MaxentModel(rng.integers(1, 50, SYMBOLS).astype(float), hash_bits=8)
    model.weights[...] = rng.normal(0, 0.5, model.weights.shape)
    return model


def build_unigram_scorer(training_texts):
    """Return a reference scorer for a text's n_tokens, n_known and base_score, and the training token count."""
    counts = Counter(
        token for text in training_texts for token in [*words_of(text), "end"]
    )
    smoothed_total = counts.total() + len(counts) + 1

    def score(text):
        token_counts = [counts[token] for token in [*words_of(text), "end"]]
        base_score = sum(math.log10((n + 1) / smoothed_total) for n in token_counts)
        return pytest.approx(
            [len(token_counts), sum(map(bool, token_counts)), base_score], rel=1e-10
        )

    return score, counts.total()


def test_next_symbol_probabilities_sum_to_one(random_model):
    history = np.array([5, 4000, 77], np.uint16)
    continuations = np.column_stack(
        [np.tile(history, (SYMBOLS, 1)), np.arange(SYMBOLS, dtype=np.uint16)]
    )
    log_probs = random_model.log10_probabilities(
        continuations.ravel(), 4 * np.arange(SYMBOLS + 1)
    )
    assert (
        10 ** (log_probs - random_model.log10_probabilities(history, np.array([0, 3])))
    ).sum() == pytest.approx(1, 1e-4)


def test_gradient_from_counts_matches_finite_difference(random_model):
    rng = np.random.default_rng(1)
    sequences = rng.integers(0, SYMBOLS, 50).astype(np.uint16), np.array([0, 20, 50])
    observed, expected = np.zeros((2, *random_model.weights.shape), np.float32)
    random_model.add_counts(*sequences, observed, expected)

    perturbation = rng.normal(0, 0.01, observed.shape)
    log_likelihoods = []
    for delta in (perturbation, -2 * perturbation):
        random_model.weights += delta
        log_likelihoods.append(
            random_model.log10_probabilities(*sequences).sum() * math.log(10)
        )
    assert (log_likelihoods[0] - log_likelihoods[1]) / 2 == pytest.approx(
        ((observed - expected) * perturbation).sum(), abs=1e-3
    )


def test_counts_are_exact_with_rare_word_join_and_model_learns_word_order(spark):
    phrase = "north east south west"
    training_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(i, 20)} {phrase}" for i in range(300)),
    ]
    model = LanguageModel.fit(
        create_corpus_df(spark, [(None, text) for text in training_texts]),
        steps=3,
        common_words=30,
    )
    texts = [phrase, " ".join(reversed(phrase.split())), "never seen", *EDGE_CASE_TEXTS]
    rows = records(
        model.score(
            create_corpus_df(spark, [*enumerate(texts), (0, phrase), (None, phrase)])
        )
    )

    reference_scorer, n_tokens = build_unigram_scorer(training_texts)
    assert model.vocabulary.n_tokens == n_tokens and len(rows) == len(texts) + 2
    for row in rows:
        assert [row["n_tokens"], row["n_known"], row["base_score"]] == reference_scorer(
            texts[row["doc_id"] or 0]
        )
        assert -math.inf < row["score"] < 0
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert scores[0] > scores[1] + 3


def test_uses_salted_join_for_words_rare_only_in_training(spark, like_a_cluster):
    training_texts = ["a a a b", "a a"]
    text = "b unseen " * 50
    model = LanguageModel.fit(
        create_corpus_df(spark, enumerate(training_texts)), steps=1, common_words=2
    )
    scores = model.score(create_corpus_df(spark, enumerate([text] * 200)))
    assert "_salt" in get_query_plan(scores)
    ((metrics, n_rows),) = Counter(row[1:4] for row in scores.collect()).items()
    assert (
        list(metrics) == build_unigram_scorer(training_texts)[0](text) and n_rows == 200
    )


def test_model_fit_on_empty_corpus_can_score(spark):
    model = LanguageModel.fit(create_corpus_df(spark, []), steps=1)
    (row,) = model.score(create_corpus_df(spark, [(1, "two words")])).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0
    assert model.score(create_corpus_df(spark, [])).isEmpty()


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark, medium):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(medium, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference_scorer, n_tokens = build_unigram_scorer(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = index_by_id(queries.language_model_scores(spark, medium))
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        assert (row["held_out"], row["train_tokens"]) == (
            doc_id in held_out_ids,
            n_tokens,
        )
        assert [row["n_tokens"], row["n_known"], row["base_score"]] == reference_scorer(
            texts[doc_id]
        )
    gain = sum(
        rows[doc_id]["score"] - rows[doc_id]["base_score"] for doc_id in held_out_ids
    )
    assert gain / sum(rows[doc_id]["n_tokens"] for doc_id in held_out_ids) > 0.2
