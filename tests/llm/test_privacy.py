"""Tests for detecting and redacting PII and quasi-identifiers. All addresses and numbers are synthetic."""

import hashlib
import itertools
import math
import re
from random import Random

import pytest

from mirrorline.llm import queries
from mirrorline.llm.identifiers import find_identifiers
from mirrorline.llm.privacy import Sanitizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_records


def find_reference_spans(text):
    def get_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        luhn_sum = sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(get_digits(match)))
        )
        return 13 <= len(get_digits(match)) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_identifiers_match_reference_regexes():
    rng = Random(0)
    fragments = [
        *"a.@+-( é٣",
        "1",
        "255",
        "256",
        "0.1",
        ".007",
        "x.y",
        "4111 1111 1111 1111",
        "+1 555 0100 22",
    ]
    for text in (
        "".join(rng.choices(fragments, k=rng.randint(1, 16))) for _ in range(20_000)
    ):
        assert [
            mention[:3] for mention in find_identifiers(text)
        ] == find_reference_spans(text)


def test_long_near_matches_do_not_take_quadratic_time():
    text = " ".join(["a" * 500_000 + "@", "7" * 500_000, "0" * 9000 + "1.2.3.4"])
    assert [mention.entity for mention in find_identifiers(text)] == ["1.2.3.4"]


def test_disclosures_match_brute_force_cooccurrence_counts(spark):
    rng = Random(1)
    entities = ["10.0.0.1", "10.0.0.2", "10.0.0.3", "zed"]
    words = [f"{a}{b}xword" for a in "ab" for b in "cdefghij"]
    texts = [
        " ".join(rng.sample(words, 2) + rng.sample(entities, rng.random() < 0.2))
        for _ in range(250)
    ]
    texts += [f"10.0.0.1 acxword {n}" for n in "pqr"] * 4 + [
        f"10.9.9.1 10.9.9.2 rarity {n}" for n in "pqr"
    ]
    terms = [
        {form for term in re.findall(r"\w+", text) for form in (term, f"{term[:3]}*")}
        for text in texts
    ]

    expected = []
    for entity, term in itertools.product(
        [*entities, "10.9.9.1", "10.9.9.2"], set().union(*terms)
    ):
        entity_doc_ids = [n for n, text in enumerate(texts) if entity in text.split()]
        cooccurrences = [texts[n] for n in entity_doc_ids if term in terms[n]]
        if cooccurrences:
            information_content = math.log2(len(texts) / len(entity_doc_ids))
            pmi = information_content + math.log2(
                len(cooccurrences) / sum(term in doc_terms for doc_terms in terms)
            )
            expected += [(entity, term, pmi, information_content)] * (
                pmi >= information_content / 2
            )
    actual = Sanitizer(alpha=2, names=frozenset({"zed"})).disclosures(
        create_documents_df(spark, texts)
    )
    assert len(expected) > 10 and to_multiset(actual) == to_multiset(expected)


def test_generalises_or_redacts_quasi_identifiers_only_in_documents_with_their_entity(
    spark,
):
    pii_texts = [
        f"Note {n}: Ann@Clinic.example of Zyxtown, an oncologist and marathoner."
        for n in "abc"
    ]
    clean_texts = [
        f"Note {n}: a doctor and an example of the market, by ann at the clinic."
        for n in "abc" * 30
    ]
    sanitizer = Sanitizer(broader={"oncologist": "doctor"})
    rows = (
        sanitizer.sanitize(
            create_documents_df(spark, [*pii_texts, "Zyxtown is far.", *clean_texts])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].sanitized == "Note a: [EMAIL] of [REMOVED], an doctor and mar*."
    assert rows[0].spans == [
        ("email", 8, 26),
        ("term", 30, 37),
        ("term", 42, 52),
        ("term", 57, 67),
    ]
    assert all((row.sanitized, row.spans) == (row.text, []) for row in rows[3:])


@pytest.mark.parametrize("n_copies", [1, 5])
def test_masks_name_when_email_appears_in_one_distinct_text(spark, n_copies):
    pii_texts = ["Ask Quillon of Zyxtown at quillon.02@mail.example"] * n_copies
    clean_texts = [
        "Zyxtown is far.",
        *(f"Ask {n} of the quiet ones at home." for n in range(100)),
    ]
    rows = (
        Sanitizer()
        .sanitize(create_documents_df(spark, [*pii_texts, *clean_texts]))
        .orderBy("doc_id")
        .collect()
    )
    for row in rows[:n_copies]:
        assert row.sanitized == "Ask qui* of [REMOVED] at [EMAIL]"
        assert row.spans == [("email", 26, 49), ("term", 4, 11), ("term", 15, 22)]
    assert [(row.sanitized, row.spans) for row in rows[n_copies:]] == [
        (text, []) for text in clean_texts
    ]


def test_base_spans_match_reference_on_recorded_documents(spark, recorded_dir):
    texts = {
        doc_id: text for doc_id, text, *_ in read_records(recorded_dir, "documents")
    }
    rows = queries.personal_data(spark, recorded_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            serialized_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans) and bool(row.spans) == bool(spans)


@pytest.mark.parametrize("n_rows", [0, 20])
def test_handles_edge_case_rows_and_overlapping_identifiers(spark, n_rows):
    # "end" and "y" only occur alongside their identifiers, so both are redacted as quasi-identifiers.
    redactions = {
        "🧪 +1 10.0.0.1 555 end": "🧪 [PHONE] [REMOVED]",
        "y " * 50_000 + "a@b.c": "[REMOVED] " * 50_000 + "[EMAIL]",
    }
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *((None, text) for text in [*redactions, *redactions]),
    ][:n_rows]
    docs = with_conflicting_columns(
        create_documents_df(spark, records), "spans", "row", "mentions", "a.b"
    )
    result_df = Sanitizer().sanitize(docs).drop("spans")
    assert to_multiset(result_df) == to_multiset(
        (*row, "row", "mentions", "a.b", redactions.get(row[1], row[1]))
        for row in records
    )
