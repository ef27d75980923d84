"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from mirrorline.llm import queries, queries_sql
from mirrorline.llm.arrays import lengths_to_offsets
from mirrorline.llm.components import find_connected_components
from mirrorline.llm.jaccard import JaccardJoin
from mirrorline.llm.size_aware import SizeAwareJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


def shingles(text, n_words):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = itertools.combinations(enumerate(sets), 2)
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= threshold * len(a | b)
    }


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Return edge cases, near-duplicates with and without their original, an edit chain and texts sharing a passage."""
    rng = Random(0)
    original = generate_text(rng, 90)
    omitted_original = generate_text(rng, 90)
    shared_passage = generate_text(rng, 50)
    edit_chain = [generate_text(rng, 70)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        "A",
        "É",
        "é",
        "a b c",
        "A\tb\nC ",
        "a b c d e f g",
        "a b c d e f g h",
        *edit_chain,
    ]
    texts += [original] * 20 + [
        apply_random_edits(rng, text, rng.randint(1, 3))
        for text in [original, omitted_original] * 40
    ]
    texts += [
        f"{generate_text(rng, rng.randint(1, 30))} {shared_passage}" for _ in range(50)
    ]
    return rng.sample(texts, len(texts))


def build_similarity_join(sets, threshold):
    sizes = np.array([len(members) for members in sets])
    return SizeAwareJoin(
        np.concatenate([sorted(members) for members in sets]),
        lengths_to_offsets(sizes),
        sizes,
        threshold,
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(3, 4), Fraction(1)]
)
@pytest.mark.parametrize("boundary", [0, 3, 100])
def test_finds_each_similar_pair_once_for_any_light_heavy_boundary(threshold, boundary):
    rng = Random(1)
    sets = [set(rng.sample(range(16), rng.randint(1, 15))) for _ in range(150)]
    join = build_similarity_join(sets, threshold)
    actual = [
        sorted((a, b))
        for a, candidates in join.candidates(boundary)
        for b in join.similar(a, candidates)[0]
    ]
    assert sorted(map(tuple, actual)) == sorted(
        brute_force_similar_pairs(sets, threshold)
    )


def test_cost_model_separates_small_sets_of_common_elements_from_large_sets():
    rng = Random(2)
    small_sets = [rng.sample(range(200), 5) for _ in range(2000)]
    large_sets = [rng.sample(range(200, 100_000), 400) for _ in range(20)]
    join = build_similarity_join(small_sets + large_sets, Fraction(3, 4))
    assert (
        join.prefix_lengths[:2000].max()
        <= join.cheapest_boundary()
        < join.prefix_lengths[2000:].min()
    )


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(chunk_bytes=50_000, cell_shingles=900)]
)
def test_groups_match_brute_force_with_single_or_multiple_cells(spark, texts, join):
    sets = [shingles(text, 5) for text in texts]
    labels = label_connected_components(
        len(sets), brute_force_similar_pairs(sets, 0.75)
    )
    expected = [
        (doc_id, len(sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]
    assert to_multiset(
        join.groups(create_documents_df(spark, texts)).drop("text_hash")
    ) == to_multiset(expected)


def test_pairs_match_brute_force_over_distinct_sets(spark, texts):
    sets = [shingles(text, 2) for text in texts]
    pairs_df, members_df = JaccardJoin(
        n_words=2, threshold=0.5, cell_shingles=1500
    ).pairs(create_documents_df(spark, texts))
    representatives = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force_similar_pairs(sets, 0.5).items()
        if set(pair) <= set(representatives)
    ]
    assert to_multiset(members_df) == to_multiset(enumerate(representatives))
    assert to_multiset(pairs_df) == to_multiset(expected)


def test_connected_components_on_path_and_star_graphs(spark):
    path = Random(3).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in [*range(101, 150), 200]),
    ]
    assert to_multiset(
        find_connected_components(create_df(spark, edges, "a bigint, b bigint"))
    ) == to_multiset(expected)


def test_near_duplicates_match_reference_sql_on_recorded_documents(spark, recorded_dir):
    assert_matches_corpus_sql(
        queries.near_copies(spark, recorded_dir),
        recorded_dir,
        queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
    )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    retained = [
        (3, "a b"),
        (3, "other"),
        (None, "nameless"),
        (4, None),
        (4, None),
        (5, "twice"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*retained, (None, "A B"), (7, "a  b"), (5, "twice")]
        ),
        "size",
        "kept",
    )
    assert to_multiset(JaccardJoin().drop_near_copies(docs_df)) == to_multiset(
        (*row, "size", "kept") for row in retained
    )


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin().groups(create_documents_df(spark, [])).collect() == []
