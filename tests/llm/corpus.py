"""Synthetic text generators and edge-case inputs that every corpus operator must handle."""

import random

from pyspark.sql import functions as F

from riskloom.operators.bounded import create_small_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "north": "ka ri tu me lo sa ne vi po hu ja ky".split(),
    "south": "qué ción ado ell rra ñó bue zca dor iez gua cha".split(),
    "east": "ßch ung keit pf zü ach ge ver tz öl wei ein".split(),
}
# Names that operators use for their output or intermediate columns.
CLASHING_COLUMNS = "score label size shard slot count digest node copies target epochs row keys notices language terms".split()


def generate_text(seed, n_words=80, lang="north"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 4, 4])))
        for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choice([""] * 9 + [",", ".", ".\n"]) for word in words
    ).replace("\n ", "\n")


def replace_words(text, positions):
    """Replace the words at ``positions`` with tokens that occur nowhere else in the text."""
    return " ".join(
        f"edit{n}x{max(positions)}" if n in positions else word
        for n, word in enumerate(text.split())
    )


def make_documents(spark, rows):
    """Create a DataFrame from texts (assigned ids from 0) or from tuples of the leading ``SCHEMA`` fields."""
    padded = [
        (*row, None, None)[:4] if isinstance(row, tuple) else (n, row, None, None)
        for n, row in enumerate(rows)
    ]
    return create_small_dataframe(spark, padded, SCHEMA).coalesce(3)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, label int")


def with_clashing_columns(docs_df):
    return docs_df.withColumns(
        {name: F.lit("theirs") for name in [*CLASHING_COLUMNS, "odd.name"]}
    )


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
