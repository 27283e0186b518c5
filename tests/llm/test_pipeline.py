"""Test the pipeline stages on injected bad rows, edge cases and empty input, and the pipeline end to end."""

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, create_corpus_df
from tests.support import collect_column, read_stored_rows
from tillwatch.llm.tasks import stage


def get_doc_ids(index_df):
    return {doc_id for ids in collect_column(index_df, "doc_ids") for doc_id in ids}


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, small, name, apply):
    docs = create_corpus_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "no id", "a"),
            (3, "one"),
            (3, "other", "b"),
        ],
    )
    result = apply(spark, docs, small)
    assert result.count() and (
        result.columns == docs.columns or name == "training_shards"
    )
    assert apply(spark, create_corpus_df(spark, []), small).isEmpty()


def test_each_filter_drops_its_injected_bad_row(spark, medium):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(medium, "documents")
    }
    items = [row["text"] for row in read_stored_rows(medium, "benchmark")]
    labelled = [
        (row["quality"], texts[row["doc_id"]])
        for row in read_stored_rows(medium, "labels")
    ]
    clean_texts = [
        text
        for quality, text in labelled
        if quality and len(text) > 2000 and not any(item in text for item in items)
    ]
    leak = f"{clean_texts[2]} {items[0]}"
    near_duplicate = f"{clean_texts[0]} End."
    low_quality_text = min(labelled)[1]

    docs = create_corpus_df(
        spark, enumerate([*clean_texts[:2], leak, near_duplicate, low_quality_text])
    )
    for (name, apply), expected_count in zip(corpus_pipeline.STAGES, (4, 3, 2)):
        docs = stage(apply(spark, docs, medium), name)
        assert sorted(collect_column(docs, "doc_id")) == list(range(expected_count))


def test_shards_contain_no_duplicates_or_leaks(spark, small, tmp_path):
    written_ids = get_doc_ids(corpus_pipeline.run(spark, small, str(tmp_path)))
    texts = [
        row["text"]
        for row in read_stored_rows(small, "documents")
        if row["doc_id"] in written_ids
    ]
    assert len(set(texts)) == len(texts) > 100
    assert not any(
        item["text"] in text
        for item in read_stored_rows(small, "benchmark")
        for text in texts
    )
    assert (tmp_path / "shard-000000.bin").exists()
