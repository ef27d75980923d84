"""Tests for exact shard sizes and the sampling distributions that make the shuffle uniform."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from mirrorline.llm import queries
from mirrorline.llm.sharding import (
    draw_hypergeometric,
    sample_cell_counts,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_records


def assert_balanced_and_contiguous(rows, n_shards):
    positions = sorted((row.shard, row.slot) for row in rows)
    assert positions == sorted((i % n_shards, i // n_shards) for i in range(len(rows)))


@pytest.mark.parametrize("n_empty_colours", [0, 20])
def test_samples_follow_hypergeometric_distribution(n_empty_colours):
    rng = np.random.default_rng(0)
    population = np.array([3, *[0] * n_empty_colours, 2, 4])
    frequencies = Counter(
        tuple(draw_hypergeometric(rng, population, 4).tolist()) for _ in range(6000)
    )
    for sample, observed in frequencies.items():
        expected = (
            6000 * math.prod(map(math.comb, population, sample)) / math.comb(9, 4)
        )
        assert sum(sample) == 4 and abs(observed - expected) < 4 * math.sqrt(expected)


def test_per_partition_cell_counts_match_both_marginals_at_scale():
    partition_sizes = np.array([7, 0, 2, 10, 1]) * 10**10
    cell_sizes = np.array([5, 5, 0, 10]) * 10**10
    matrix = np.array(
        [sample_cell_counts(i, partition_sizes, cell_sizes, seed=3) for i in range(5)]
    )
    assert (matrix.sum(axis=1) == partition_sizes).all() and (
        matrix.sum(axis=0) == cell_sizes
    ).all()
    assert matrix == pytest.approx(
        np.outer(partition_sizes / partition_sizes.sum(), cell_sizes), rel=1e-3
    )


def test_shuffle_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(40_000, numPartitions=5)
    sharded = shuffle_into_shards(df, 4, repeatable=True).orderBy("id").toArrow()
    ids, shards, slots = (column.to_numpy() for column in sharded.columns)
    assert abs(np.bincount(ids // 4000 * 4 + shards) - 1000).max() < 4 * math.sqrt(1000)
    assert abs(np.corrcoef(ids, slots)[0, 1]) < 0.02
    assert (np.diff(ids[np.lexsort((slots, shards))]) > 0).mean() == pytest.approx(
        0.5, abs=0.01
    )
    assert (
        sharded == shuffle_into_shards(df, 4, repeatable=True).orderBy("id").toArrow()
    )
    assert (
        sharded
        != shuffle_into_shards(df, 4, seed=1, repeatable=True).orderBy("id").toArrow()
    )


def test_recorded_documents_are_balanced_across_sixteen_shards(spark, recorded_dir):
    rows = queries.shuffled_shards(spark, recorded_dir).collect()
    assert_balanced_and_contiguous(rows, 16)
    texts = {
        doc_id: text.encode()
        for doc_id, text, *_ in read_records(recorded_dir, "documents")
    }
    assert {row[:4] for row in rows} == {
        (n, len(text) + 1, zlib.crc32(text), "rows") for n, text in texts.items()
    }


def test_write_shards_preserves_edge_case_rows_and_extra_columns(spark, tmp_path):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_TEXTS, (None, None), (9, "twice"), (9, "twice")]
        ),
        "slot",
        "a.b",
    )
    write_shards(shuffle_into_shards(docs, 3), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced_and_contiguous(written_df.collect(), 3)
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(
        docs.drop("slot")
    )


def test_raises_when_input_changes_between_passes(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("aaa\nbbb\n")
    sharded_df = shuffle_into_shards(
        spark.read.text(str(tmp_path / "lines.txt")), 2, repeatable=True
    )
    (tmp_path / "lines.txt").write_text("a\nb\nc\nd\n")
    with pytest.raises(PythonException, match="not repeatable"):
        sharded_df.collect()


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(create_documents_df(spark, []), 16).collect() == []
