"""Tests for cutting-stock planning and lossless packing of token ids into sequences."""

import itertools
import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mirrorline.llm import queries
from mirrorline.llm.cutting_stock import bucket_lengths, plan_patterns, price_patterns
from mirrorline.llm.packing import pack_documents, pack_ids
from mirrorline.llm.tokens import tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import create_df, read_records


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_token_ids(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


def count_tokens_per_sequence(pieces, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous and fit the capacity."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= capacity
    )
    return list(token_counts.values())


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**11), min_size=1),
    st.integers(1, 40),
)
def test_plan_meets_demand_exactly(histogram, max_classes):
    lengths, counts = np.array(sorted(histogram.items())).T
    widths, demand = bucket_lengths(lengths, counts, max_classes)
    plan = plan_patterns(widths, demand, 40)
    assert (
        len(widths) <= max_classes
        and demand.sum() == counts.sum()
        and widths[-1] == lengths[-1]
    )
    assert (
        sum(pattern * n_sequences for pattern, n_sequences in plan).tolist()
        == demand.tolist()
    )
    assert all(pattern @ widths <= 40 for pattern, _ in plan)


def test_knapsack_pricing_finds_optimal_pattern():
    rng = np.random.default_rng(0)
    for _ in range(30):
        widths = np.sort(rng.choice(np.arange(1, 30), 5, replace=False))
        limits, prices = np.minimum(rng.integers(1, 4, 5), 30 // widths), rng.uniform(
            -0.1, 1, 5
        )
        all_patterns = np.array(
            list(itertools.product(*(range(limit + 1) for limit in limits)))
        )
        best_value = (all_patterns[all_patterns @ widths <= 30] @ prices).max()
        assert price_patterns(widths, limits, prices, 30)[0] @ prices == pytest.approx(
            best_value
        )


def test_column_generation_beats_first_fit_decreasing():
    # First-fit decreasing needs 1,100 sequences for this input.
    plan = plan_patterns(
        np.array([23, 26, 27, 51]), np.array([1200, 600, 600, 600]), 100
    )
    assert sum(n_sequences for _, n_sequences in plan) == 900


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = Random(0)
    fragments = [
        *"  \n\t.,!'a7é\u00a0\u2028\u3000\x85\x1c",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(4000)),
    ]
    actual = (
        tokenize(create_documents_df(spark, texts), tokenizer_path(name), 1)
        .orderBy("doc_id")
        .toArrow()["ids"]
    )
    assert actual.to_pylist() == encode_token_ids(texts, name)


def test_recorded_documents_are_packed_losslessly_with_little_padding(
    spark, recorded_dir
):
    doc_ids, texts, *_ = zip(*read_records(recorded_dir, "documents"))
    ids = dict(zip(doc_ids, encode_token_ids(texts)))
    packed_counts = Counter()
    pieces = queries.packed_pieces(spark, recorded_dir).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids[piece.doc_id]) // 4,
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in ids.items()
    }
    assert np.mean(count_tokens_per_sequence(pieces, 2048)) > 0.99 * 2048


def test_splits_documents_too_long_to_share_a_sequence(spark):
    docs = create_df(
        spark,
        [(doc_id, bytes(4 * 140)) for doc_id in range(300)],
        "doc_id bigint, ids binary",
    )
    packed = pack_ids(docs, capacity=256, max_padding=0.03)
    assert (
        np.mean(count_tokens_per_sequence(packed.place(packed.pieces).collect(), 256))
        > 0.96 * 256
    )


def test_sequences_preserve_tokens_of_edge_case_and_duplicate_rows(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, records), "ids", "row", "length"
    )
    actual = Counter()
    for sequence in (
        pack_documents(docs, tokenizer_path(), 1, capacity=1000)
        .sequences(pad_id=7)
        .collect()
    ):
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4"), sum(sequence.lengths)
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 1000) and set(
            ids[n_tokens:]
        ) <= {7}
        actual.update(
            zip(
                np.repeat(np.array(sequence.doc_ids, object), sequence.lengths),
                ids.tolist(),
            )
        )
    expected = zip(records, encode_token_ids(text for _, text in records))
    assert actual == Counter(
        (record[0], token)
        for record, ids in expected
        for token in np.frombuffer(ids, "<u4")
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(create_documents_df(spark, []), tokenizer_path(), 1)
        .sequences()
        .collect()
        == []
    )
