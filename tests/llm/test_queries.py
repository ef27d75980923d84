"""Tests for every corpus query on edge-case and empty tables. The texts and email address are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mirrorline.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import to_multiset

TEXTS = [
    *EDGE_CASE_TEXTS,
    *[generate_text(Random(0), 40)] * 4,
    "write to kim@mail.example",
    None,
    None,
]
IDS = [*range(len(TEXTS) - 2), None, None]
TABLES = {
    "documents": {
        "doc_id": IDS,
        "text": TEXTS,
        "lang": ["aa", "zz", None] * 5,
        "source": [None, "web", None] * 5,
    },
    "pages": {
        "page_id": IDS,
        "url": [None, "a", "b"] * 5,
        "html": [text and f"<article><p>{text}" for text in TEXTS],
    },
    "labels": {"doc_id": IDS, "toxic": [0, 1, None] * 5},
    "embeddings": {
        "vec_id": [0, 1, 2, 3, 4, 20, 40, None],
        "embedding": [
            [1.0, 0],
            [2, 1],
            [2, 5],
            [-1, 0],
            [None, 1],
            [0, 0],
            None,
            [9, 9],
        ],
    },
}
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "row size start length ids offset shard slot rank vector key kept held_out SCORE spans terms decoded".split()
PER_ROW_QUERIES = [
    queries.shuffled_shards,
    queries.page_texts,
    queries.near_copies,
    queries.exact_copies,
    queries.piece_round_trip,
    queries.document_languages,
    queries.personal_data,
    queries.toxicity_scores,
]


def write_tables(output_dir, n_rows=None):
    for name, columns in TABLES.items():
        table = pa.table(columns)[:n_rows]
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat(column, len(table)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("query", PER_ROW_QUERIES)
def test_returns_one_result_per_edge_case_row(spark, tmp_path, query):
    rows = query(spark, write_tables(tmp_path)).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(zip(IDS))
    assert not any(value in CONFLICTING_COLUMNS for row in rows for value in row)


def test_packs_all_tokens_of_edge_case_rows(spark, tmp_path):
    pieces = queries.packed_pieces(spark, write_tables(tmp_path)).collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert to_multiset(piece[:1] for piece in first_pieces) == to_multiset(zip(IDS))
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_excludes_invalid_vectors_from_queries_and_results(spark, tmp_path):
    actual = queries.nearest_vectors(spark, write_tables(tmp_path))
    assert to_multiset(actual) == to_multiset(
        [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]
    )


@pytest.mark.parametrize(
    "query", [*PER_ROW_QUERIES, queries.packed_pieces, queries.nearest_vectors]
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, 0)).collect() == []
