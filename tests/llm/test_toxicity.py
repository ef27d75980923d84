"""Tests for block-max search against brute force and toxicity scores on held-out labels. The insults are synthetic."""

import math
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from mirrorline.llm import queries
from mirrorline.llm.arrays import lengths_to_offsets
from mirrorline.llm.block_max import BlockMaxIndex, SparseRows
from mirrorline.llm.toxicity import (
    count_terms,
    fit_toxicity_model,
    score_toxicity,
    compute_tfidf,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, read_records

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize("k", [1, 7, 2000])
def test_index_returns_exact_top_k_with_stable_tie_breaking(k):
    rng = np.random.default_rng(0)
    dense = (
        rng.integers(1, 4, (1500, 40))
        / 4
        * (rng.random((1500, 40)) < 0.5 / np.arange(1, 41))
    )
    rows, terms = np.nonzero(dense)
    vectors = SparseRows(
        terms, dense[rows, terms], lengths_to_offsets(np.count_nonzero(dense, axis=1))
    )
    index = BlockMaxIndex(vectors, 40, block_size=8)
    for query_id in range(120):
        scores = dense @ dense[query_id]
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row] > 0
        ]
        actual, similarities = index.search(*vectors.row(query_id), k)
        assert (actual.tolist(), similarities.tolist()) == (
            expected,
            scores[expected].tolist(),
        )


def test_tfidf_weights_word_stem_and_length_features():
    counts = count_terms(
        pa.array(["Zork, “ZORKÉD” zork! fine", ""]),
        pa.array(["zor*", "zorkéd", "absent"]),
    )
    assert [column.tolist() for column in counts] == [
        [0, 1, 3, 3],
        [3, 1, 5, 1],
        [0, 3, 4],
    ]
    expected = np.array([2 * (1 + math.log(3)), 4, 1 + math.log(5)])
    assert compute_tfidf(counts, np.array([2, 4, 9, 1])).weights == pytest.approx(
        [*expected / np.linalg.norm(expected), 1]
    )


@pytest.fixture(scope="module")
def trained(spark):
    """Return 600 texts (every sixth is toxic) and a model fitted on the first 400 plus 60 near-duplicates of one."""
    rng = Random(0)
    insults = ["zorkface", "zorkbrain", "yuxwit"]
    texts = [
        " ".join([generate_text(rng, 60), *rng.choices(insults, k=2 * (n % 6 == 0))])
        for n in range(600)
    ]
    near_duplicates = [f"{texts[0]} harmless {n}" for n in range(60)]
    labels = [
        *((n, int(n % 6 == 0)) for n in range(400)),
        *((n, 1) for n in range(600, 660)),
    ]
    labels += [(None, 1), (1, None), (2, 7), (0, 1), (0, 0), (9999, 1)]
    return texts, fit_toxicity_model(
        create_documents_df(spark, texts + near_duplicates),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_unlabelled_texts_with_evidence(spark, trained):
    texts, model = trained
    assert "harmless" not in model.vocabulary.to_pylist()
    for row in (
        score_toxicity(create_documents_df(spark, texts), model)
        .filter("doc_id >= 400")
        .collect()
    ):
        is_toxic = row.doc_id % 6 == 0
        assert (
            row.score == pytest.approx(int(is_toxic), abs=0.1)
            and bool(row.terms) == is_toxic
        )
        assert sum(example.votes for example in row.evidence) == 15
        assert all(
            example.example_id < 400 and example.toxic_share == is_toxic
            for example in row.evidence
        )


def test_scores_edge_case_and_duplicate_rows(spark, trained):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "fine words " * 20_000 + "yuxwit zorkface")] * 2,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, records), "score", "terms"
    )
    scored_df = score_toxicity(docs, trained[1])
    assert to_multiset(scored_df.selectExpr("doc_id", "score > 0.3")) == to_multiset(
        (doc_id, doc_id is None) for doc_id, _ in records
    )
    assert score_toxicity(docs.limit(0), trained[1]).collect() == []


def test_empty_training_set_produces_zero_scores(spark):
    model = fit_toxicity_model(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(create_documents_df(spark, ["any text"]), model).first()[
        2:
    ] == (0, [], [])


def test_recall_and_false_positive_rate_on_held_out_labels(spark, recorded_dir):
    labels = {
        doc_id: toxic for doc_id, _, toxic in read_records(recorded_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, recorded_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
    )
