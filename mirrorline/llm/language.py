"""Language identification using multinomial naive Bayes over hashed character n-grams.

Tasks count n-grams per language and hash bucket. The model is a single log-probability matrix whose size is
bounded by the bucket count and ``max_languages``, regardless of corpus size. The matrix is broadcast, and
each batch of texts is scored by multiplying its sparse count matrix by it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from mirrorline.llm.arrays import run_offsets, value_counts
from mirrorline.llm.frames import annotate, checkpoint_to_parquet, to_valid_utf8
from mirrorline.llm.texts import as_objects, iter_chunks

UNDETERMINED = "und"

# Keep chunks and windows small so their arrays stay in the CPU cache between passes.
_CHUNK_BYTES = 1 << 18
_WINDOW_SIZE = 1 << 15
# Upper bound on n-grams times languages in a single scoring step.
_PRODUCT_ENTRIES = 1 << 21
_LANGUAGES_PER_FLUSH = 32
# Fibonacci hashing multiplier (2**32 divided by the golden ratio): odd, with well-distributed bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Ngrams:
    """Hash lowercased character n-grams of length 1 to ``max_order`` into ``2 ** bits`` buckets."""

    max_order: int = 4
    bits: int = 18

    def __post_init__(self) -> None:
        if self.max_order < 1 or not 1 <= self.bits <= 24:
            raise ValueError(
                "N-grams need an order of at least 1, and from 1 to 24 bits."
            )

    @property
    def _padding(self) -> int:
        """Sentinel text index for padding between texts: the largest that fits in a 32-bit key alongside a bucket."""
        return (1 << (32 - self.bits)) - 1

    def count(
        self, texts: pa.Array, window_size: int = _WINDOW_SIZE
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse ``(text index, bucket, count)`` arrays for each window of characters, sorted by text index."""
        for chunk, ngram_keys in self._windows(texts, window_size):
            keys, counts = value_counts(ngram_keys)
            padding_start = np.searchsorted(keys, np.uint32(self._padding << self.bits))
            keys = keys[:padding_start]
            yield (keys >> self.bits) + chunk.start, keys & (
                (1 << self.bits) - 1
            ), counts[:padding_start]

    def add_to(self, totals: np.ndarray, texts: pa.Array) -> None:
        """Add n-gram counts to the per-bucket ``totals`` in place. Counts are not per text, so no sort is needed."""
        for _, keys in self._windows(texts, _WINDOW_SIZE):
            buckets = keys[keys < self._padding << self.bits] & ((1 << self.bits) - 1)
            np.add.at(totals, buckets, 1)

    def _windows(
        self, texts: pa.Array, window_size: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        pad_index = self._padding
        pad_length = self.max_order - 1
        for chunk in iter_chunks(texts, _CHUNK_BYTES, max_rows=pad_index):
            lowercased = as_objects(pc.utf8_lower(texts[chunk]))
            padded = (
                "".join(f" {text}{' ' * pad_length}" for text in lowercased)
                + " " * pad_length
            )
            code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
            runs = np.array(
                [
                    (text_index, len(text) + 1, pad_index, pad_length)
                    for text_index, text in enumerate(lowercased)
                ]
            )
            key_prefixes = np.repeat(
                runs[:, ::2].astype(np.uint32).ravel() << self.bits,
                runs[:, 1::2].ravel(),
            )
            for start in range(0, len(key_prefixes), window_size):
                yield chunk, self._cells(
                    code_points[start:], key_prefixes[start : start + window_size]
                )

    def _cells(self, code_points: np.ndarray, key_prefixes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(key_prefixes), np.uint32)
        keys = np.empty((self.max_order, len(key_prefixes)), np.uint32)
        for order in range(self.max_order):
            hashes += code_points[order : order + len(key_prefixes)]
            hashes *= _HASH_MULTIPLIER
            keys[order] = hashes
        keys >>= 32 - self.bits
        keys |= key_prefixes
        return keys.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: ``languages`` in ascending order, their log priors, and a row of log-probabilities per bucket."""

    ngrams: Ngrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _count_ngrams(examples: DataFrame, ngrams: Ngrams) -> DataFrame:
    """Aggregate n-gram counts over all examples as ``lang, bucket, n``. An extra final bucket holds the text count."""
    n_buckets = 1 << ngrams.bits

    def flush(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while totals:
            language, bucket_counts = totals.popitem()
            seen_buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen_buckets)),
                    "bucket": seen_buckets,
                    "n": bucket_counts[seen_buckets],
                }
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_buckets + 1, np.int64))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                totals[language][n_buckets] += len(texts)
                ngrams.add_to(totals[language], texts)
                if len(totals) >= _LANGUAGES_PER_FLUSH:
                    yield from flush(totals)
        yield from flush(totals)

    partial_counts = examples.mapInArrow(
        count_partition, "lang string, bucket long, n long"
    )
    return partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def _collect_totals(counts: DataFrame, n_buckets: int) -> dict[str, np.ndarray]:
    """Collect one count array per language. Executors pack them, so the driver receives only four bytes per bucket."""

    def pack_counts(language_counts: pa.Table) -> pa.Table:
        totals = np.bincount(
            language_counts["bucket"].to_numpy(),
            language_counts["n"].to_numpy(),
            n_buckets + 1,
        )
        return pa.table(
            {
                "lang": language_counts["lang"][:1],
                "totals": [totals.astype("<f4").tobytes()],
            }
        )

    packed = (
        counts.groupBy("lang")
        .applyInArrow(pack_counts, "lang string, totals binary")
        .toArrow()
    )
    return {
        lang.as_py(): np.frombuffer(totals.as_buffer(), "<f4")
        for lang, totals in zip(*packed.columns)
    }


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    ngrams: Ngrams = Ngrams(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on all rows with a language label and a text containing a letter. Duplicate rows are each counted.

    If no rows qualify, the model has no languages. Raises ``ValueError`` if there are more than ``max_languages``.
    """
    examples = docs.select(
        to_valid_utf8(text_column).alias("text"),
        col(language_column).cast("string").alias("lang"),
    )
    counts = checkpoint_to_parquet(
        _count_ngrams(
            examples.filter(isnotnull("lang") & col("text").rlike(r"\p{L}")), ngrams
        )
    )
    n_buckets = 1 << ngrams.bits
    distinct_languages = (
        counts.filter(col("bucket") == n_buckets)
        .select("lang")
        .limit(max_languages + 1)
    )
    languages = sorted(distinct_languages.toArrow()["lang"].to_pylist())
    if len(languages) > max_languages:
        raise ValueError(
            f"Column {language_column} holds more than {max_languages} languages."
        )

    totals = _collect_totals(counts, n_buckets)
    # Skip n-grams unseen in training: they carry no signal, and smoothing would favour the language with the least data.
    seen_buckets = np.flatnonzero(
        sum(bucket_counts[:-1] for bucket_counts in totals.values())
    )
    log_probabilities = np.zeros((n_buckets, len(languages)), np.float32)
    for language_index, language in enumerate(languages):
        smoothed = totals[language][seen_buckets].astype(float) + smoothing
        log_probabilities[seen_buckets, language_index] = np.log(
            smoothed / smoothed.sum()
        )
    n_texts = np.array([totals[language][-1] for language in languages], float)
    return LanguageModel(
        ngrams, languages, np.log(n_texts / n_texts.sum()), log_probabilities
    )


def _score_ngrams(
    texts: pa.Array, ngrams: Ngrams, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood and the fraction of n-grams with above-uniform probability, per text and language."""
    n_buckets, n_languages = log_probabilities.shape
    window_size = int(
        np.clip(_PRODUCT_ENTRIES // (ngrams.max_order * n_languages), 1, _WINDOW_SIZE)
    )
    (log_likelihoods, n_frequent), n_total = np.zeros(
        (2, len(texts), n_languages)
    ), np.zeros((len(texts), 1))
    uniform_log_prob = np.float32(-np.log(n_buckets))
    for rows, buckets, counts in ngrams.count(texts, window_size):
        bucket_log_probs = log_probabilities.take(buckets, axis=0)
        weights = counts.astype(float)
        # An all-zero row marks a bucket unseen in training.
        is_frequent = (uniform_log_prob < bucket_log_probs) & (bucket_log_probs < 0)
        offsets = run_offsets(rows)
        unique_rows = rows[offsets[:-1]]
        for row, (start, end) in zip(unique_rows.tolist(), pairwise(offsets.tolist())):
            log_likelihoods[row] += weights[start:end] @ bucket_log_probs[start:end]
            n_frequent[row] += weights[start:end] @ is_frequent[start:end]
        n_total[unique_rows, 0] += np.add.reduceat(weights, offsets[:-1])
    return log_likelihoods, n_frequent / n_total


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (the most likely language of the full text), its posterior ``score``, and ``familiarity``.

    The posterior only compares the training languages, so it is often near 1 even for an unknown language.
    Use ``familiarity`` to detect such texts: it is the fraction of a text's n-grams whose probability in
    the predicted language is higher than under a uniform distribution over the buckets.

    Ties go to the language that sorts first. A text that is null or has no letters gets ``und`` and zero
    scores, as does every text if the model has no languages. Rows are scored independently, so duplicates
    are preserved. Existing columns with an output column's name are replaced, and all others are kept.
    """
    ngrams = model.ngrams
    log_priors = model.log_priors
    labels = np.array([*model.languages, UNDETERMINED], object)
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not len(log_priors):
            return labels.repeat(len(texts)), np.zeros(len(texts)), np.zeros(len(texts))
        log_likelihoods, familiarities = _score_ngrams(
            texts, ngrams, broadcast_log_probs.value
        )
        log_joint = log_priors + log_likelihoods
        best_index = log_joint.argmax(axis=1)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1)[:, None]).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        familiarity = familiarities[np.arange(len(texts)), best_index]
        return (
            labels[np.where(has_letter, best_index, -1)],
            posterior * has_letter,
            familiarity * has_letter,
        )

    return annotate(
        docs,
        text_column,
        lambda: predict_batch,
        "lang_pred string, score double, familiarity double",
    )
