"""Tests for Naive Bayes language identification against reference counts and held-out documents."""

import math
import tracemalloc
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from mirrorline.llm import queries
from mirrorline.llm.arrays import value_counts
from mirrorline.llm.language import (
    Ngrams,
    _score_ngrams,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, read_records

LABELLED_SCHEMA = "lang string, text string"


def test_scores_match_posteriors_from_unhashed_counts(spark):
    def count_ngrams(text):
        padded = f" {text.lower()} "
        return Counter([*padded[:-1], *map(str.__add__, padded, padded[1:])])

    examples = [
        ("xx", "abba cab"),
        ("xx", "Baba"),
        ("yy", "cdc dace"),
        (None, "zzz"),
        ("yy", None),
        ("zz", "123"),
    ]
    counts = {
        "xx": count_ngrams("abba cab") + count_ngrams("Baba"),
        "yy": count_ngrams("cdc dace"),
    }
    vocab = counts["xx"] + counts["yy"]

    def likelihood(lang, text):
        total = counts[lang].total() + 0.1 * len(vocab)
        return math.prod(
            (counts[lang][ngram] + 0.1) / total
            for ngram in count_ngrams(text).elements()
            if ngram in vocab
        )

    model = fit_language_model(
        create_df(spark, examples, LABELLED_SCHEMA), ngrams=Ngrams(max_order=2)
    )
    assert model.languages == ["xx", "yy"]
    for row in identify_languages(
        create_documents_df(spark, ["ca", "AC", "q", "dab"]), model
    ).collect():
        joint = {"xx": 2 * likelihood("xx", row.text), "yy": likelihood("yy", row.text)}
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            max(joint.values()) / sum(joint.values()), rel=1e-4
        )
        in_vocab = [ngram in vocab for ngram in count_ngrams(row.text).elements()]
        assert row.familiarity == pytest.approx(sum(in_vocab) / len(in_vocab))


@pytest.mark.parametrize("max_order, n_languages", [(1, 1), (4, 3), (6, 200)])
def test_counts_and_scores_each_ngram_once_for_empty_duplicate_and_long_texts(
    max_order, n_languages
):
    def iter_hash_buckets(text):
        padded = f" {text.lower()}{' ' * max_order}"
        for start in range(len(text) + 1):
            hashed = 0
            for character in padded[start : start + max_order]:
                hashed = (hashed + ord(character)) * 0x9E3779B1 % 2**32
                yield hashed >> 24

    texts = [
        "",
        "a",
        "a",
        " \0\n",
        "Жук 🧪" * 900,
        "",
        generate_text(Random(0), 4_000, "abcdefgh"),
        "z" * 20_000,
        "",
    ]
    matrix = (
        np.random.default_rng(0).uniform(-10, -1, (256, n_languages)).astype(np.float32)
    )
    matrix[::7] = 0
    scores = _score_ngrams(pa.array(texts), Ngrams(max_order, bits=8), matrix)
    for text, log_likelihoods, familiarities in zip(texts, *scores, strict=True):
        counts = np.bincount(list(iter_hash_buckets(text)), minlength=256)
        assert np.array_equal(log_likelihoods, counts @ matrix)
        assert np.array_equal(
            familiarities,
            counts @ ((-math.log(256) < matrix) & (matrix < 0)) / counts.sum(),
        )

    totals = np.zeros(256, np.int64)
    Ngrams(max_order, bits=8).add_to(totals, pa.array(texts))
    assert np.array_equal(
        totals,
        np.bincount(
            [bucket for text in texts for bucket in iter_hash_buckets(text)],
            minlength=256,
        ),
    )


@pytest.mark.parametrize(
    "values", [[], [7], [3, 3], [5, -1, 5, 2**62, -1, 5], [[2, 1], [1, 0]]]
)
def test_value_counts_matches_numpy(values):
    values = np.array(values, np.int64)
    for actual, expected in zip(
        value_counts(values), np.unique(values, return_counts=True), strict=True
    ):
        assert actual.dtype == expected.dtype and np.array_equal(actual, expected)


def test_scoring_handles_window_with_only_trailing_padding():
    for length in range(2**16 - 5, 2**16 + 1):
        log_likelihoods, _ = _score_ngrams(
            pa.array(["a" * length]), Ngrams(bits=8), np.full((256, 1), -1, np.float32)
        )
        assert log_likelihoods.item() == -4 * (length + 1)


def test_batch_scoring_has_bounded_peak_memory():
    texts = pa.array(["some words " * 300] * 1_200)
    matrix = np.full((1 << 18, 4), -9, np.float32)
    tracemalloc.start()
    try:
        _score_ngrams(texts, Ngrams(), matrix)
        assert tracemalloc.get_traced_memory()[1] < 3 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_accuracy_on_held_out_documents(spark, recorded_dir):
    languages = {
        doc_id: lang for doc_id, _, lang, *_ in read_records(recorded_dir, "documents")
    }
    rows = queries.document_languages(spark, recorded_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in languages
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_handles_edge_cases_and_ties_without_truncating_long_texts(spark):
    model = fit_language_model(
        create_df(spark, [("el", "αβγ δεζ"), ("ru", "абв где")], LABELLED_SCHEMA)
    )
    mixed_text = generate_text(Random(0), 20_000, "αβγδεζ") + generate_text(
        Random(0), 30_000, "абвгде"
    )
    texts = [
        None,
        "",
        " 12 🧪!",
        "q",
        mixed_text,
        (None, "ΑΒΓ ΔΕΖ " * 9),
        (None, "ΑΒΓ ΔΕΖ " * 9),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "score", "lang_pred"
    )
    expected = [
        (0, "und", 0.0),
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "el", 0.5),
        (4, "ru", 1.0),
    ]
    expected += [(None, "el", 1.0)] * 2
    assert to_multiset(
        identify_languages(docs, model).select("doc_id", "lang_pred", "score")
    ) == to_multiset(expected)
    assert identify_languages(docs.limit(0), model).collect() == []


def test_unseen_script_has_low_familiarity_despite_high_score(spark):
    rng = Random(0)
    examples = [
        ("aa", generate_text(rng, 20_000, "abcdefgh")),
        ("zz", generate_text(rng, 20_000, "stuvwxyz")),
    ]
    docs = create_documents_df(
        spark,
        [
            generate_text(rng, 300, "abcdefgh"),
            generate_text(rng, 300, "абвгдежз"),
            "12 + 34",
        ],
    )
    model = fit_language_model(create_df(spark, examples, LABELLED_SCHEMA))
    seen_script, unseen_script, no_letters = (
        identify_languages(docs, model).orderBy("doc_id").collect()
    )
    assert seen_script.familiarity > 0.9 and no_letters.familiarity == 0
    assert unseen_script.score > 0.9 and unseen_script.familiarity < 0.15


def test_identifies_many_languages_across_multiple_windows(spark):
    rng = Random(0)
    scripts = {
        f"l{n:03}": "".join(chr(0x4E00 + 6 * n + letter) for letter in range(6))
        for n in range(100)
    }
    model = fit_language_model(
        create_df(
            spark,
            [
                (lang, generate_text(rng, 200, alphabet))
                for lang, alphabet in scripts.items()
            ],
            LABELLED_SCHEMA,
        )
    )
    docs = create_df(
        spark,
        [
            (lang, generate_text(rng, 1500, alphabet))
            for lang, alphabet in scripts.items()
        ],
        LABELLED_SCHEMA,
    ).coalesce(1)
    assert to_multiset(
        identify_languages(docs, model).select("lang", "lang_pred")
    ) == to_multiset(zip(scripts, scripts))


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(create_documents_df(spark, ["words"]), model).first()[
        2:
    ] == ("und", 0, 0)


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            create_df(spark, [(lang, "text") for lang in "abc"], LABELLED_SCHEMA),
            max_languages=2,
        )
