"""Helpers for building small test corpora."""

from random import Random

import duckdb

from tests.support import to_multiset, create_df

# Null, empty, whitespace-only, non-alphabetic, multi-byte and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 + 34",
    "a",
    "Ünï  cödé\r\n日本語 🧪\0",
    "x" * 70_000,
    "long text, again. " * 6_000,
]


def generate_text(rng: Random, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate ``n_words`` random space-separated words from ``alphabet``."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def create_documents_df(spark, texts, n_partitions=3):
    """Create a ``doc_id, text`` DataFrame from ``(doc_id, text)`` pairs, or from texts using their index as the ID."""
    records = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, records, "doc_id bigint, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(df, *column_names):
    """Add columns whose values are their own names, to test for collisions with an operator's columns."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in column_names))


def assert_matches_corpus_sql(result_df, tables_dir, query):
    """Assert that the DataFrame matches the columns, types and rows of a DuckDB query over ``documents``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(query).to_arrow_table()
    actual = result_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(map(dict.values, actual.to_pylist())) == to_multiset(
        map(dict.values, expected.to_pylist())
    )
