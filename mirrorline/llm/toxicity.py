"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

With the full vocabulary, nearest neighbours reflect topic rather than tone. Features are therefore limited
to terms that a G-test on the examples associates with toxicity. An extra dimension for text length
distinguishes an isolated word in a long text from an insult. Terms are words and their prefix stems,
which generalize to other forms of a word in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, greatest, lit, log, xxhash64

from mirrorline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_lists,
    concat_ranges,
    value_counts,
    unpack_lists,
)
from mirrorline.llm.block_max import BlockMaxIndex, SparseRows
from mirrorline.llm.frames import (
    annotate,
    materialize_lookup,
    checkpoint_to_parquet,
    to_valid_utf8,
)
from mirrorline.llm.shingles import build_shingle_sets
from mirrorline.llm.texts import iter_chunks, split_terms

STEM_LENGTHS = (3, 5, 7)

# Keeps the inverse-distance weight finite for an example at distance 0.
_MIN_DISTANCE = 0.01
_SKETCH_SHINGLES, _SKETCH_WORDS = 16, 3
_RESULT_SCHEMA = (
    "score double, terms array<string>, "
    "evidence array<struct<example_id: bigint, similarity: double, toxic_share: double, votes: int>>"
)


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length, with null where a word is too short."""
    stems = (
        pc.if_else(
            pc.greater_equal(pc.utf8_length(words), length),
            pc.utf8_slice_codeunits(words, 0, length),
            None,
        )
        for length in STEM_LENGTHS
    )
    return pa.concat_arrays(
        [words, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]
    )


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Count the vocabulary terms in each text. An extra final dimension holds the text's word count plus one."""
    words = split_terms(texts)
    n_terms = len(vocabulary)
    term_ids = (
        pc.index_in(_expand_with_stems(words.vocabulary), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    term_ids = term_ids.reshape(len(STEM_LENGTHS) + 1, -1)
    hits = np.flatnonzero((term_ids >= 0).any(axis=0)[words.codes])
    rows = np.searchsorted(words.offsets, hits, side="right") - 1
    terms = term_ids[:, words.codes[hits]]
    keys, counts = value_counts(
        np.append(
            (rows << 32 | terms)[terms >= 0], np.arange(len(texts)) << 32 | n_terms
        )
    )
    row_ends = np.flatnonzero(keys & 0xFFFFFFFF == n_terms)
    counts[row_ends] += np.diff(words.offsets)
    return SparseRows(keys & 0xFFFFFFFF, counts, np.append(0, row_ends + 1))


def compute_tfidf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors with sublinear (logarithmic) term frequency."""
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    rows = offsets_to_parent_indices(counts.offsets)
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    )


def _fit_isotonic(
    raw_scores: np.ndarray, n_toxic: np.ndarray, n_total: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of toxic rate on raw score, using the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []

    def smoothed_rate(pool: np.ndarray) -> float:
        return (pool[1] + 0.5) / (pool[2] + 1)

    unique_scores, inverse = np.unique(raw_scores, return_inverse=True)
    for score, toxic, n in zip(
        unique_scores, np.bincount(inverse, n_toxic), np.bincount(inverse, n_total)
    ):
        pool = np.array([score * n, toxic, n])
        while pools and (
            pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]
            or smoothed_rate(pools[-1]) >= smoothed_rate(pool)
        ):
            pool += pools.pop()
        pools.append(pool)
    return np.array([pool[0] / pool[2] for pool in pools]), np.array(
        [smoothed_rate(pool) for pool in pools]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier: TF-IDF features, indexed examples and a calibration curve from raw score to probability.

    Examples with identical vectors share one index row, which stores their smallest id and label counts.
    """

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    n_toxic: np.ndarray
    n_examples: np.ndarray
    k: int
    calibration: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.zeros(1))

    def _vote(
        self, similarity: np.ndarray, n_toxic: np.ndarray, n_examples: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the inverse-distance-weighted toxic rate of the ``k`` nearest examples, and the votes per row."""
        n_votes = np.clip(self.k - lengths_to_offsets(n_examples)[:-1], 0, n_examples)
        weights = n_votes / (1 + _MIN_DISTANCE - similarity)
        return (
            weights @ (n_toxic / np.maximum(n_examples, 1)) / (weights.sum() or 1),
            n_votes,
        )

    def judge(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[float, list[tuple]]:
        """Return the calibrated score of one vector and the neighbours that contributed to it."""
        rows, similarity = self.index.search(terms, weights, self.k)
        raw_score, n_votes = self._vote(
            similarity, self.n_toxic[rows], self.n_examples[rows]
        )
        evidence = (
            self.example_ids[rows],
            similarity,
            self.n_toxic[rows] / self.n_examples[rows],
            n_votes,
        )
        return np.interp(raw_score, *self.calibration), list(
            zip(*(col[n_votes > 0].tolist() for col in evidence))
        )

    def calibrated_on(self, vectors: SparseRows) -> ToxicityModel:
        """Return a model calibrated on the leave-one-out scores of the indexed examples."""
        samples = []
        for row, (n_toxic, n_total) in enumerate(zip(self.n_toxic, self.n_examples)):
            rows, similarity = self.index.search(*vectors.row(row), self.k + 1)
            is_self = rows == row
            for label, n in ((1, n_toxic), (0, n_total - n_toxic)):
                if n:
                    raw_score, _ = self._vote(
                        similarity,
                        self.n_toxic[rows] - is_self * label,
                        self.n_examples[rows] - is_self,
                    )
                    samples.append((raw_score, n * label, n))
        return (
            replace(self, calibration=_fit_isotonic(*np.array(samples).T))
            if samples
            else self
        )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id, toxic, text`` for a bounded sample of labelled rows, dropping near-duplicates of earlier ones.

    Without deduplication, every word of a frequently copied toxic text would appear toxic.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = texts.join(
        materialize_lookup(labels.orderBy(xxhash64("doc_id")).limit(max_examples)),
        "doc_id",
    )
    sample = sample.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))

    def build_sketches(chunk: pa.Array) -> list[pa.Array]:
        hashes, offsets = build_shingle_sets(pa.chunked_array([chunk]), _SKETCH_WORDS)
        lengths = np.minimum(np.diff(offsets), _SKETCH_SHINGLES)
        return [
            pack_lists(
                hashes.view(np.int64)[concat_ranges(offsets[:-1], lengths)],
                lengths_to_offsets(lengths),
            )
        ]

    sample = checkpoint_to_parquet(
        annotate(sample, "text", lambda: build_sketches, "sketch array<long>")
    )
    shingles = sample.select("doc_id", "toxic", explode("sketch").alias("shingle"))
    first_seen = materialize_lookup(
        shingles.groupBy("toxic", "shingle").agg(F.min("doc_id").alias("first_id"))
    )
    new_fraction = expr("avg(int(first_id = doc_id)) AS new")
    novelty = (
        shingles.join(first_seen, ["toxic", "shingle"])
        .groupBy("doc_id")
        .agg(new_fraction)
    )
    return sample.join(
        materialize_lookup(novelty.filter("new < 0.5")), "doc_id", "left_anti"
    ).drop("sketch")


def _g_statistic(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Compute the G-test statistic of independence from a term's document counts in toxic and clean examples."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    joint = sum_xlogx(
        toxic, clean, n_toxic - toxic, n_clean - clean, lit(n_toxic + n_clean)
    )
    return 2 * (
        joint
        - sum_xlogx(
            toxic + clean, n_toxic + n_clean - toxic - clean, lit(n_toxic), lit(n_clean)
        )
    )


def _select_terms(
    examples: DataFrame, min_g: float, min_lift: float, max_terms: int
) -> pa.Array:
    def count_terms_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            words = split_terms(part["text"])
            expanded = _expand_with_stems(words.vocabulary).dictionary_encode()
            rows, codes, _ = words.counts()
            terms = (
                expanded.indices.fill_null(-1)
                .to_numpy()
                .reshape(len(STEM_LENGTHS) + 1, -1)[:, codes]
            )
            keys, _ = value_counts((rows << 32 | terms)[terms >= 0])
            term_label_keys = (keys & 0xFFFFFFFF) * 2 + part["toxic"].to_numpy()[
                keys >> 32
            ]
            clean, toxic = (
                np.bincount(term_label_keys, minlength=2 * len(expanded.dictionary))
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                {"term": expanded.dictionary, "toxic": toxic, "clean": clean}
            )

    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    toxic, clean = F.sum("toxic"), F.sum("clean")
    terms = examples.mapInArrow(
        count_terms_by_label, "term string, toxic long, clean long"
    ).groupBy("term")
    terms = terms.agg(
        greatest(_g_statistic(toxic, clean, n_toxic, n_clean), lit(0.0)).alias("g"),
        (toxic * n_clean >= min_lift * clean * n_toxic).alias("lifted"),
    )
    selected = (
        terms.filter(F.col("lifted") & (F.col("g") >= min_g))
        .orderBy(desc("g"), "term")
        .limit(max_terms)
    )
    return selected.toArrow()["term"].combine_chunks()


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 1, np.int64)
        for part in (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_chunks(batch["text"])
        ):
            totals += np.bincount(count_terms(part, vocabulary).terms)
        yield pa.record_batch({"term": np.arange(len(totals)), "n": totals})

    totals = (
        texts.select("text")
        .mapInArrow(count_doc_frequencies, "term long, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    frequencies = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(vocabulary) + 1
    )
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    k: int = 15,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    min_g: float = 15.1,
    min_lift: float = 4.0,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, computing IDF over all of ``docs``.

    A term is selected if its G statistic is at least ``min_g`` (15.1 corresponds to p = 0.0001) and it is at
    least ``min_lift`` times as frequent in toxic examples as in clean ones. Set both to 0 to keep every term,
    up to ``max_terms``. Null ids and labels other than 0 or 1 are ignored. An id with conflicting labels is
    treated as toxic, and an id with several texts uses the first in sort order. With no examples, all
    scores are 0.
    """
    doc_id = F.col(id_column).cast("long").alias("doc_id")
    toxic = F.col(label_column).cast("int").alias("toxic")
    texts = docs.select(doc_id, to_valid_utf8(text_column).alias("text"))
    examples = _sample_examples(texts, labels.select(doc_id, toxic), max_examples)
    vocabulary = _select_terms(examples, min_g, min_lift, max_terms)
    idf = _compute_idf(texts, vocabulary)

    def vectorize(chunk: pa.Array) -> list[pa.Array]:
        terms, weights, offsets = compute_tfidf(count_terms(chunk, vocabulary), idf)
        return [pack_lists(terms, offsets), pack_lists(weights, offsets)]

    vectors_df = annotate(
        examples, "text", lambda: vectorize, "terms array<long>, weights array<double>"
    )
    vectors_df = vectors_df.groupBy("terms", "weights").agg(
        F.min("doc_id").alias("id"), F.sum("toxic"), F.count("*")
    )
    terms, weights, *metadata = vectors_df.toArrow().sort_by("id").columns
    vectors = SparseRows(unpack_lists(terms)[0], *unpack_lists(weights))
    model = ToxicityModel(
        vocabulary,
        idf,
        BlockMaxIndex(vectors, len(idf)),
        *(c.to_numpy() for c in metadata),
        k,
    )
    return model.calibrated_on(vectors)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (toxicity probability), ``terms`` (matched toxic terms) and ``evidence`` (voting neighbours).

    Texts are never truncated. A null or empty text gets the same score as any text with no toxic terms.
    Similarity ties are broken by example id. Each row is scored independently from its text, so duplicate
    rows are preserved. Existing columns are kept unless an output column has the same name.
    """

    def score_batch(texts: pa.Array) -> tuple[list, pa.Array, list]:
        vectors = compute_tfidf(count_terms(texts, model.vocabulary), model.idf)
        baseline = model.judge(np.array([len(model.vocabulary)]), np.ones(1))
        has_terms = np.diff(vectors.offsets) > 1
        predictions = [
            model.judge(*vectors.row(row)) if has_terms[row] else baseline
            for row in range(len(texts))
        ]
        matched_terms = model.vocabulary.take(
            vectors.terms[vectors.terms < len(model.vocabulary)]
        )
        scores, evidence = zip(*predictions)
        return (
            scores,
            pack_lists(matched_terms, vectors.offsets - np.arange(len(texts) + 1)),
            evidence,
        )

    return annotate(docs, text_column, lambda: score_batch, _RESULT_SCHEMA)
