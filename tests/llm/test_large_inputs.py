"""Test the query plans used for large corpora, where no aggregate or id list is small enough to broadcast."""

from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import length, xxhash64

from tests.llm.support import index_by_id, create_corpus_df, create_df, generate_text
from tests.support import collect_column
from tillwatch.llm.exact_dedup import exact_duplicate_groups
from tillwatch.llm.mixing import MixSettings, mix_sources
from tillwatch.llm.near_dedup import near_duplicate_groups
from tillwatch.llm.page_archive import archive_pages, list_pages
from tillwatch.llm.tasks import sample_by_hash
from tillwatch.operators import joins

DUPLICATE_IDS = range(10, 6010)


@pytest.fixture
def salted_keys(monkeypatch, like_a_cluster):
    """Disable broadcast joins and record the join keys on which skew is detected."""
    skewed_keys = set()
    original_hot_keys = joins.hot_keys

    def record_hot_keys(df, key):
        if hot_values := original_hot_keys(df, key):
            skewed_keys.add(key)
        return hot_values

    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "hot_keys", record_hot_keys)
    return skewed_keys


def test_skewed_near_dedup_assigns_copies_to_component_of_original(spark, salted_keys):
    text = generate_text("copied", 60)
    docs = create_corpus_df(
        spark,
        [
            (1, f"{text} End."),
            (2, generate_text("other", 60)),
            (3, None),
            *((doc_id, text) for doc_id in DUPLICATE_IDS),
        ],
    )
    components = {
        doc_id: row["component_id"]
        for doc_id, row in index_by_id(near_duplicate_groups(docs)).items()
    }
    assert components == {1: 1, 2: 2, 3: 3} | dict.fromkeys(DUPLICATE_IDS, 1)
    assert salted_keys == {"set_digest", "original"}


def test_skewed_exact_dedup_keeps_largest_id(spark, salted_keys):
    docs = create_corpus_df(
        spark,
        [
            (1, "same text"),
            (2, "some text"),
            *((doc_id, "Same Text") for doc_id in DUPLICATE_IDS),
        ],
    )
    groups = {
        doc_id: (row["keep_id"], row["group_size"])
        for doc_id, row in index_by_id(exact_duplicate_groups(docs)).items()
    }
    assert groups == {2: (2, 1)} | dict.fromkeys(
        [1, *DUPLICATE_IDS], (DUPLICATE_IDS[-1], len(DUPLICATE_IDS) + 1)
    )
    assert salted_keys == {"digest"}


def test_skewed_duplicate_pages_are_archived_as_revisits_of_one_response(
    spark, salted_keys, tmp_path
):
    html = f"<p>{generate_text('error page', 300)}</p>"
    rows = [
        (1, None, "<p>short</p>"),
        *((page_id, None, html) for page_id in DUPLICATE_IDS),
    ]
    pages = create_df(spark, "page_id long, url string, html string", rows)
    archive = archive_pages(pages, str(tmp_path), datetime(2024, 1, 1, tzinfo=UTC))
    pages_by_id = index_by_id(list_pages(archive.records()), "page_id")
    assert Counter(
        (row["record_type"], row["refers_to"], row["payload_bytes"])
        for row in pages_by_id.values()
    ) == {
        ("response", None, 12): 1,
        ("response", None, len(html.encode())): 1,
        ("revisit", DUPLICATE_IDS[-1], len(html.encode())): len(DUPLICATE_IDS) - 1,
    }
    assert archive.payloads().filter(
        length("payload") > 0
    ).count() == 2 and salted_keys == {"digest"}


@pytest.mark.usefixtures("salted_keys")
def test_dominant_source_is_downsampled_to_its_weight(spark):
    docs = create_corpus_df(
        spark,
        [
            (doc_id, "two words", "web" if doc_id % 4 else "books")
            for doc_id in range(4000)
        ],
    )
    mixed_df = mix_sources(docs, MixSettings({"web": 1, "books": 1}))
    assert mixed_df.columns == docs.columns and Counter(
        collect_column(mixed_df, "source")
    ) == {"web": 2000, "books": 2000}


@pytest.mark.parametrize(
    ("n_rows", "n"), [(0, 5), (4, 5), (5, 5), (300_000, 1), (300_000, 1000)]
)
def test_hash_prefilter_does_not_change_sample(spark, n_rows, n):
    df = spark.range(n_rows)
    expected = collect_column(df.orderBy(xxhash64("id"), "id").limit(n), "id")
    assert collect_column(sample_by_hash(df, "id", n), "id") == expected
