"""Tests for the prefix-table encoder and the decoder against the sentencepiece package."""

import hashlib
import os
from itertools import pairwise, starmap
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from mirrorline.llm import queries
from mirrorline.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    PieceModel,
    decode_ids,
    encode_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_records


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def package(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel.load(model_path)


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return PieceDecoder(model)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text(" ▁=-.\r\nabeinrst", max_size=80), max_size=8))
def test_encode_matches_sentencepiece(package, encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        package.encode(text) for text in texts
    ]


def test_encode_matches_sentencepiece_for_all_pieces_and_repeated_spaces(
    package, model, encoder
):
    texts = [
        *model.ids,
        *(" " * n + suffix for n in range(70) for suffix in ("", "x", "\n")),
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == package.encode(texts)


@settings(deadline=None, max_examples=200)
@example(
    [
        [0, 264],
        [3 + 0xC3, 1, 3 + 0xA9],
        [],
        [1, 3 + 0xC3, 3 + 0xA9, 2],
        [1, 28705, 264],
        [3 + 0x20, 264],
    ]
)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999)), max_size=5))
def test_decode_matches_sentencepiece(package, decoder, encoded):
    assert decoder.decode(pa.array(encoded, pa.list_(pa.int32()))).to_pylist() == list(
        map(package.decode, encoded)
    )


def test_encode_matches_naive_bpe_with_tied_scores_and_unreachable_pieces():
    rng = Random(0)
    for _ in range(40):
        pieces = sorted(
            {
                " ",
                "a",
                "b",
                *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(14)),
            }
        )
        ids, scores = {piece: n for n, piece in enumerate(pieces)}, [
            rng.randint(0, 4) for _ in pieces
        ]
        encoder = PieceEncoder(
            PieceModel(ids, scores, [piece.encode() for piece in pieces], [])
        )
        for text in ("".join(rng.choices("ab", k=20)) for _ in range(10)):
            symbols = list(f" {text}")
            while merges := [
                (-scores[ids[a + b]], n)
                for n, (a, b) in enumerate(pairwise(symbols))
                if a + b in ids
            ]:
                _, pos = min(merges)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            assert encoder.encode(pa.array([text])).to_pylist() == [
                [ids[symbol] for symbol in symbols]
            ]


def test_round_trip_matches_sentencepiece_on_recorded_documents(
    spark, recorded_dir, package
):
    def build_expected_row(doc_id, text, *_):
        ids = package.encode(text)
        hash_inputs = ",".join(map(str, ids)), package.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    expected = starmap(build_expected_row, read_records(recorded_dir, "documents"))
    assert to_multiset(queries.piece_round_trip(spark, recorded_dir)) == to_multiset(
        expected
    )


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark, model, package):
    records = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(
        create_documents_df(spark, records), "ids", "decoded"
    )
    rows = decode_ids(encode_texts(docs, model), model).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(records)
    assert all(
        (row.ids, row.decoded) == (package.encode(row.text or ""), row.text or "")
        for row in rows
    )
    assert decode_ids(encode_texts(docs.limit(0), model), model).collect() == []


def test_null_ids_decode_to_empty_string(spark, model):
    ids_df = spark.createDataFrame([(None,), ([None, 1, 264, 2],)], "ids array<int>")
    assert [row.decoded for row in decode_ids(ids_df, model).collect()] == ["", "a"]
