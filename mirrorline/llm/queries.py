"""Queries that run each corpus operator on a full table in a directory, replacing large outputs with digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    get,
    length,
    sha2,
    size,
    transform,
)

from mirrorline.llm import (
    exact_dedup,
    html_text,
    language,
    packing,
    pieces,
    sharding,
    toxicity,
)
from mirrorline.llm.identifiers import IDENTIFIER_KINDS
from mirrorline.llm.jaccard import JaccardJoin
from mirrorline.llm.neighbours import PermutationIndex
from mirrorline.llm.privacy import Sanitizer

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
N_SHARDS = 16
N_NEIGHBOURS = 20
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    """Read ``<tables_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{tables_dir}/{table_name}.parquet")


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def describe_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece's position and the CRC-32 of its token ids."""
    tokenizer_path = _get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    packed = packing.pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    assigned = packed.place(packed.pieces.withColumn("ids_crc32", crc32("ids")))
    return assigned.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def predict_languages(docs: DataFrame) -> DataFrame:
    """Train a language classifier on 80% of ``docs`` and add ``held_out, lang_pred, score`` to every row."""
    with_holdout = docs.withColumn("held_out", _in_fold(0, 5))
    return language.identify_languages(
        with_holdout, language.fit_language_model(with_holdout.filter("NOT held_out"))
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), N_NEIGHBOURS
    )


def packed_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return describe_pieces(
        read_corpus_table(spark, tables_dir, "documents"), tokenizer_dir
    )


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 16 shards with equal row counts."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return sharding.shuffle_into_shards(docs, N_SHARDS, repeatable=True).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = html_text.extract_text(read_corpus_table(spark, tables_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents into connected components (Jaccard similarity >= 0.75 on five-word shingles)."""
    components = JaccardJoin().groups(read_corpus_table(spark, tables_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first member and size of each document's exact-duplicate group, after whitespace normalization."""
    return exact_dedup.find_copies(
        read_corpus_table(spark, tables_dir, "documents")
    ).drop("text_hash")


def piece_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    model = pieces.PieceModel.load(
        _get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return pieces.encode_texts(
        read_corpus_table(spark, tables_dir, "documents"), model, decoded=True
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS bigint) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of each document, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return predict_languages(docs).select("doc_id", "held_out", "lang_pred", "score")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, with the spans of identifiers and the terms that disclose them."""

    def serialize_spans(spans: Column | str) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = [
        size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in IDENTIFIER_KINDS
    ]
    digest = sha2(serialize_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias(
        "base_sha256"
    )
    return (
        Sanitizer()
        .sanitize(docs)
        .select("doc_id", *counts, digest, serialize_spans("spans").alias("spans"))
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability and supporting evidence, holding out 25% of the labels."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    is_held_out = _in_fold(2, 4)
    model = toxicity.fit_toxicity_model(
        docs, read_corpus_table(spark, tables_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        concat_ws(" ", "terms").alias("terms"),
        get("evidence.example_id", 0).alias("nearest_example"),
    )
