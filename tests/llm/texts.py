"""Test texts and DataFrame helpers. All data is synthetic, including the malformed texts."""

import random

from pyspark.sql.functions import lit

from telegrid.workspace import create_local_df

_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "zü", "on", "the", "ing"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "?!",
    "x",
    "a" * 5_000,
    "same same same " * 300,
    "\ufeffZürich 🛰\ufe0f 東京は晴れ e\u0301 \u00a0\u3000 İß\x00\r\n\ttabs  and   spaces \n\n",
    "It's <|endoftext|> they'll say... 12,345.6 \"quoted\"\u2028\u0085 end ",
]


def generate_prose(seed, n_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def documents_from_texts(spark, texts, partitions=3):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents_from_rows(spark, enumerate(texts), partitions)


def documents_from_rows(spark, rows, partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def make_edge_case_rows():
    """Return rows covering edge-case texts, a text over 1 MB, a duplicate row, an ID with two texts, and a null ID."""
    return [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose("long", 200_000)]),
        (50, "twice"),
        (50, "twice"),
        (50, "other"),
        (None, "no id"),
    ]


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with operators' output and intermediate columns."""
    return df.withColumns(
        dict.fromkeys(["row", "key", "count", "a.b", *names], lit("mine"))
    )


def collect_by_doc_id(df, *columns):
    """Collect one column's values, or tuples for multiple columns, ordered by ``doc_id``."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in sorted_rows]


def assert_no_python_udfs(df, capsys):
    df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "InArrow", "InPandas"))
