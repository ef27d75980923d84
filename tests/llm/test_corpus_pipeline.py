"""End-to-end pipeline tests on a corpus that exercises every stage. The email address is synthetic."""

from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from mirrorline.execution import materialize_table
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import create_arrow_table, to_multiset, create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def corpus():
    rng = Random(0)
    first_text = generate_text(rng, 80)
    second_text = generate_text(rng, 80, "qrstuvwxyz")
    long_text = generate_text(rng, 5000)
    texts = {
        1: first_text,
        2: first_text.replace(" ", "\n"),
        3: f"{first_text} more",
        4: f"{second_text} to kim@mail.example",
        5: None,
        6: "1234 !",
        7: long_text,
        8: generate_text(rng, 3000, "абвгдежз"),
        None: generate_text(rng, 20),
    }
    records = [
        (doc_id, text, {1: "aa", 4: "zz"}.get(doc_id), None, text and len(text))
        for doc_id, text in texts.items()
    ]
    return [*records, records[0]]


def test_each_stage_produces_expected_documents(spark):
    docs_df, ids_by_stage = (
        with_conflicting_columns(
            create_df(spark, corpus(), DOCUMENTS_SCHEMA), "score", "spans"
        ),
        [],
    )
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = materialize_table(stage(spark, docs_df, ""))
        assert docs_df.dtypes == create_df(spark, [], DOCUMENTS_SCHEMA).dtypes
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 7],
        [0, 1, 3, 4, 7],
        [0, 1, 4, 7],
        [0, 1, 4, 7],
    ]
    (redacted,) = to_multiset(docs_df) - to_multiset(corpus())
    # All 81 words and their stems are unique to this document, so each could re-identify the email address.
    assert (
        redacted[0] == 4
        and redacted[1] == "[REMOVED] " * 81 + "[EMAIL]"
        and redacted[4] == len(redacted[1])
    )


def test_run_packs_retained_documents(spark, tmp_path):
    pq.write_table(
        create_arrow_table(corpus(), DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    token_counts = (
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert {row[0] for row in token_counts} == {None, 1, 4, 7} and all(
        row[1] == row[2] for row in token_counts
    )


def test_run_handles_empty_input(spark, tmp_path):
    pq.write_table(
        create_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
