"""Tests for the permutation index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from mirrorline.llm import queries
from mirrorline.llm.neighbours import PermutationIndex, PivotInvertedIndex
from tests.llm.corpus import with_conflicting_columns
from tests.support import read_records

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    expected = {}
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        expected |= {
            (query_id, vec_id): (rank, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        }
    return expected


def collect_neighbours(result_df):
    return {
        (row.query_id, row.vec_id): (row.rank, row.score) for row in result_df.collect()
    }


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    query, *rows = (rng.permutation(12)[:5].tolist() for _ in range(30))

    def get_rank(prefix, pivot):
        return prefix.index(pivot) if pivot in prefix else 5

    expected = [
        sum(abs(get_rank(query, pivot) - get_rank(row, pivot)) for pivot in range(12))
        for row in rows
    ]
    assert (
        PivotInvertedIndex(np.array(rows), 12).footrule(np.array(query)).tolist()
        == expected
    )


def test_recall_on_recorded_vectors(spark, recorded_dir):
    vectors = np.array(
        [record[1] for record in sorted(read_records(recorded_dir, "embeddings"))]
    )
    expected = brute_force_neighbours(vectors, range(0, len(vectors), 20), 20)
    actual = collect_neighbours(queries.nearest_vectors(spark, recorded_dir))
    assert len(actual) == len(expected)
    assert len(actual.keys() & expected.keys()) >= 0.95 * len(expected)
    assert all(
        score == pytest.approx(vectors[a] @ vectors[b], abs=1e-14)
        for (a, b), (_, score) in actual.items()
    )


def test_recall_with_varying_norms_and_a_dense_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 32)) * rng.lognormal(0, 0.3, (6000, 1))
    vectors[::3] = vectors[0] + rng.normal(0, 0.01, (2000, 32))
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = PermutationIndex.build(vectors_df)
    query_df = vectors_df.filter("vec_id % 100 = 0")
    expected = brute_force_neighbours(vectors, range(0, 6000, 100), 10)
    assert len(
        collect_neighbours(index.search(query_df, 10, shard_rows=2500)).keys()
        & expected.keys()
    ) >= 0.9 * len(expected)
    assert (
        collect_neighbours(index.search(query_df, 10, rerank_share=1, shard_rows=50))
        == expected
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid = [
        (10, None),
        (11, []),
        (12, [0.0, -0.0]),
        (13, [1.0, None]),
        (14, [math.nan]),
        (15, [math.inf, 1.0]),
    ]
    valid = [
        (1, [1.0, 2.0]),
        (4, [2.0, 0.0]),
        (3, [2.0]),
        (3, [2.0]),
        (2, [-1.0, -1.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*invalid, *valid, (None, [9.0, 9.0])], SCHEMA),
        "vector",
        "shard",
    )
    index = PermutationIndex.build(vectors_df)
    actual = collect_neighbours(
        index.search(vectors_df.filter("vec_id = 1 OR vec_id > 9"), 20)
    )
    assert actual == {(1, 3): (1, 2.0), (1, 4): (2, 2.0), (1, 2): (3, -3.0)}


def test_merges_results_for_duplicate_query_ids_with_one_shuffle(spark):
    vectors_df = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [0.0, 3.0]), (3, [2.0, 2.0]), (4, [-1.0, -1.0])], SCHEMA
    )
    query_df = spark.createDataFrame(
        [(9, [1.0, 0.0]), (9, [0.0, 1.0]), (9, [0.0, 1.0])], SCHEMA
    )
    result_df = PermutationIndex.build(vectors_df).search(query_df, 3, shard_rows=2)
    post_search_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("FlatMapCoGroupsInArrow")[0]
    )
    assert post_search_plan.count("Exchange") == 1
    assert sorted(map(tuple, result_df.collect())) == [
        (9, 1, 2, 3.0),
        (9, 2, 3, 2.0),
        (9, 3, 1, 1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert PermutationIndex.build(empty_df).search(empty_df, 5).collect() == []
