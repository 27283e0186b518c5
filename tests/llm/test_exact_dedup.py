"""Test exact deduplication against a dict-based reference, and check that only candidates are fully hashed."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.support import EDGE_CASE_TEXTS, create_corpus_df, generate_text
from tests.support import collect_column
from tillwatch.llm import exact_dedup
from tillwatch.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups


@pytest.mark.parametrize(
    ("bitmap_bits", "length_column"), [(1 << 26, None), (64, "n_chars")]
)
def test_ignores_only_ascii_case_and_keeps_largest_id(
    spark, monkeypatch, bitmap_bits, length_column
):
    monkeypatch.setattr(exact_dedup, "_BITMAP_BITS", bitmap_bits)
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "é",
        "É",
        "one ",
        f"{long_text}a",
        f"{long_text}b",
        f"{long_text}A",
        *["hot"] * 200,
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(doc_id)
    docs = create_corpus_df(spark, enumerate(texts)).withColumn(
        "n_chars", length("text")
    )
    assert sorted(
        exact_duplicate_groups(docs, length_column=length_column).collect()
    ) == sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    )


def test_fully_hashes_only_texts_with_same_length_and_prefix(spark, monkeypatch):
    staged_dfs, original_stage = {}, exact_dedup.stage
    monkeypatch.setattr(
        exact_dedup,
        "stage",
        lambda df, label: staged_dfs.update({label: df}) or original_stage(df, label),
    )
    text = generate_text(1, 100)
    exact_duplicate_groups(
        create_corpus_df(
            spark, enumerate([text, f"a{text}", f"b{text}", f"{text}xa", f"{text}xb"])
        )
    )
    assert sorted(collect_column(staged_dfs["full-hashes"], "doc_id")) == [3, 4]


def test_dedup_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    docs = create_corpus_df(
        spark, [(1, "a"), (2, "A"), (None, "a"), (3, "b"), (3, "b"), (4, None), (5, "")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(
        collect_column(deduped_df, "doc_id")
    ) == [2, 3, 5]
    assert drop_exact_duplicates(create_corpus_df(spark, [])).isEmpty()
