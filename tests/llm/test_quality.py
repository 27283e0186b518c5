"""Test text features against hand-computed values, and the quality classifier's held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_corpus_df,
    create_df,
    generate_text,
)
from tests.support import collect_column, read_stored_rows
from tillwatch.llm import queries
from tillwatch.llm.additive_model import AdditiveModel, BoostingSettings
from tillwatch.llm.quality import QualityClassifier
from tillwatch.llm.text_features import FEATURES, extract_text_features
from tillwatch.llm.texts import Texts


def generate_corrupted_text(seed):
    """Generate deliberately corrupted text to use as a low-quality example."""
    return generate_text(seed, 80).upper().replace(" ", "!! ")


def test_extracts_features_for_short_text_and_adjacent_blank_texts():
    empty_features, features, blank_features = extract_text_features(
        Texts.from_arrow(pa.array(["", "Go to bed.\nGo to bed.\nGo 12345#", " "]))
    )
    expected = {
        "digits": 5 / 31,
        "symbols": 1 / 31,
        "word_length": 3,
        "longest_word": 6,
        "words_per_line": 8 / 3,
        "capitalised_words": 3 / 8,
        "sentence_ends": 2 / 8,
        "repeated_words": 4 / 8,
        "commonest_word": 3 / 8,
        "repeated_phrases": 1 / 5,
        "repeated_lines": 1 / 3,
    }
    assert {name: features[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )
    assert not empty_features.any() and blank_features.sum() == 1


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    models = [
        AdditiveModel.fit(features[:3000], labels[:3000], BoostingSettings(pairs=pairs))
        for pairs in (0, 1)
    ]
    baseline_accuracy, pairwise_accuracy = (
        ((model.probability(features[3000:]) > 0.5) == labels[3000:]).mean()
        for model in models
    )
    assert baseline_accuracy < 0.6 and pairwise_accuracy > 0.95
    assert models[1].terms[-1].features == (1, 3)


def test_classifier_is_accurate_on_held_out_documents(spark, medium):
    scores = index_by_id(queries.quality_scores(spark, medium))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scores.values()
    )
    held_out_labels = [
        row
        for row in read_stored_rows(medium, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                scores[row["doc_id"]]["predicted"] == row["quality"]
                for row in held_out_labels
            ]
        )
        > 0.97
    )


def test_ignores_invalid_labels_and_scores_rows_independently(spark):
    docs = create_corpus_df(
        spark,
        [
            (
                doc_id,
                (
                    generate_text(doc_id, 80)
                    if doc_id % 2
                    else generate_corrupted_text(doc_id)
                ),
            )
            for doc_id in [*range(60), 7]
        ],
    )
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(60)),
        (2, 1),
        (3, None),
        (5, 7),
        (None, 0),
        (999, 0),
    ]
    classifier = QualityClassifier.fit(
        docs, create_df(spark, "doc_id long, quality int", labels), max_training_rows=40
    )

    unseen_df = create_corpus_df(
        spark,
        [
            (1, generate_text("a", 80)),
            (1, generate_text("a", 80)),
            (1, generate_corrupted_text("b")),
            (None, generate_text("c", 80)),
        ],
    )
    filtered_df = classifier.keep(unseen_df)
    assert filtered_df.columns == unseen_df.columns and sorted(
        collect_column(filtered_df, "doc_id"), key=str
    ) == [1, 1, None]
    edge_case_scores = index_by_id(
        create_corpus_df(spark, enumerate(EDGE_CASE_TEXTS)).select(
            "doc_id", classifier.score().alias("score")
        )
    )
    assert edge_case_scores[0]["score"] == edge_case_scores[1]["score"] and all(
        0 <= row["score"] <= 1 for row in edge_case_scores.values()
    )


def test_classifier_fit_without_labels_keeps_all_rows(spark):
    classifier = QualityClassifier.fit(
        create_corpus_df(spark, []), create_df(spark, "doc_id long, quality int", [])
    )
    assert collect_column(
        create_corpus_df(spark, [(1, "x")]).select(classifier.score().alias("score")),
        "score",
    ) == [0.5]
    assert classifier.keep(create_corpus_df(spark, [])).isEmpty()
