"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage
except the last returns exactly the ``documents`` columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from mirrorline.execution import materialize_table
from mirrorline.llm.exact_dedup import deduplicate_texts
from mirrorline.llm.jaccard import JaccardJoin
from mirrorline.llm.language import fit_language_model, identify_languages
from mirrorline.llm.privacy import Sanitizer
from mirrorline.llm.queries import describe_pieces, read_corpus_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.65
# Unigrams make up a quarter of all n-grams, so text written in a language's character set always meets this threshold.
MIN_FAMILIARITY = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently identified as a known language.

    Documents must meet both ``MIN_LANGUAGE_SCORE`` and ``MIN_FAMILIARITY``; the latter rejects unseen scripts.
    The model is trained on rows with a language label. If there are none, only documents without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(*COLUMNS)
    is_known = (col("score") >= MIN_LANGUAGE_SCORE) & (
        col("familiarity") >= MIN_FAMILIARITY
    )
    return (
        identify_languages(docs.select(*COLUMNS), model)
        .filter(is_known)
        .select(*COLUMNS)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest ID. Null text is treated as empty."""
    return deduplicate_texts(docs.select(*COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ID in each cluster. Documents without words are retained."""
    return JaccardJoin().drop_near_copies(docs.select(*COLUMNS))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it, recomputing ``n_chars`` for modified rows. No rows are dropped."""
    sanitized = Sanitizer().sanitize(docs.select(*COLUMNS))
    n_chars = when(size("spans") > 0, length("sanitized")).otherwise(col("n_chars"))
    return sanitized.withColumns({"text": col("sanitized"), "n_chars": n_chars}).select(
        *COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in 2,048-token sequences. Null text is treated as empty."""
    return describe_pieces(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``<sf_dir>/documents.parquet`` through all stages, each written as Parquet to the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
