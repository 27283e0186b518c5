"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import records
from tillwatch.sources.tables import create_small_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "size",
    "count",
    "score",
    "row",
    "kept",
    "bucket",
    "word",
    "copies",
    "digest",
    "component",
    "range",
    "a.b",
)


def generate_text(seed, n_words):
    """Generate sentences of synthetic words, with stop words making up about a third of the text."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta vi wo xu zy".split()

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 3)))

    return " ".join(
        generate_word() + ("." if rng.random() < 0.1 else "") for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "É é 😀 x\0y",
    "a" * 3000,
    generate_text("long", 40_000),
]


def create_df(spark, schema, rows, partitions=3):
    schema = StructType.fromDDL(schema)
    return create_small_df(
        spark, schema, [dict(zip(schema.names, row)) for row in rows]
    ).repartition(partitions)


def create_corpus_df(spark, rows, partitions=3):
    """Create a corpus from (doc_id, text) or (doc_id, text, source) rows, adding columns to test name collisions."""
    docs = create_df(spark, "doc_id long, text string, source string", rows, partitions)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def index_by_id(df, key="doc_id"):
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
