"""Verify token counts and IDs against the tokenizers library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_corpus_df,
    generate_text,
)
from tests.support import get_query_plan, records, read_stored_rows
from tillwatch.llm import queries
from tillwatch.llm.pretokens import ByteLevelBpe
from tillwatch.llm.texts import Texts
from tillwatch.llm.token_counts import TokenCounter, TokenEncoder, count_tokens

FRAGMENTS = [
    *"'stdmelrvS1²!é漢😀ÿ \n\0\x1c\x85 　́",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=10).map(
    "".join
) | st.text(max_size=10)


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_split_and_encode_match_reference_tokenizer(bpe, ids_of, texts):
    batch = Texts.from_arrow(pa.array(texts))
    ids, _ = bpe.encode(Texts(batch.data, bpe.split(batch)))
    assert ids.tolist() == [token for text in texts for token in ids_of(text)]


@pytest.mark.parametrize(("table_size", "cache_size"), [(1 << 18, 1 << 20), (20, 50)])
def test_results_are_independent_of_table_and_cache_size(
    spark, bpe, ids_of, table_size, cache_size
):
    docs_df = create_corpus_df(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a<|endoftext|> b",
                *(generate_text(i, 100) for i in range(100)),
            ]
        ),
        12,
    )
    counter, encoder = (
        cls.fit(docs_df, bpe, 50, table_size, cache_size)
        for cls in (TokenCounter, TokenEncoder)
    )
    for row in records(
        docs_df.select("text", counter().alias("n"), encoder().alias("ids"))
    ):
        assert np.frombuffer(row["ids"], bpe.id_type).tolist() == ids_of(row["text"])
        assert row["n"] == len(row["ids"]) // 2


def test_count_tokens_handles_nulls_duplicates_and_invalid_utf8(spark, bpe, ids_of):
    docs_df = create_corpus_df(spark, [(None, "é"), (1, None), (2, "a b"), (2, "a b")])
    assert sorted(count_tokens(docs_df, bpe).collect(), key=str) == [
        (1, 0, 0),
        (2, 3, 2),
        (2, 3, 2),
        (None, 2, 1),
    ]
    # Deliberately invalid UTF-8.
    invalid_utf8_df = docs_df.limit(1).withColumn("text", lit(b"a\xff").cast("string"))
    assert count_tokens(invalid_utf8_df, bpe).first()[1:] == (2, len(ids_of("a�")))
    assert count_tokens(create_corpus_df(spark, []), bpe).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_counts_query_is_exact_and_avoids_shuffle(spark, small, ids_of):
    counts_df = queries.token_counts(spark, small)
    assert "Exchange" not in get_query_plan(counts_df)
    counts_by_id = index_by_id(counts_df)
    for row in read_stored_rows(small, "documents"):
        n_tokens = len(ids_of(row["text"]))
        assert list(counts_by_id[row["doc_id"]].values())[1:] == [
            len(row["text"].encode()),
            n_tokens,
            n_tokens > 1024,
        ]
