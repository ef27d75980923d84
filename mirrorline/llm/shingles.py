"""Build each document's word shingle set, keeping only shingles shared with other documents, rarest first.

A corpus has as many shingles as words, too many to shuffle as rows, so documents are hash-partitioned
into chunks. Each chunk counts its shingles and sends a packed four-byte key for each one to the task that
owns its hash range. Owners sum the counts and return frequency levels in the same key order. This limits
skew: even a shingle that occurs in a third of all documents costs its owner only one entry per chunk.

Shingles are 64-bit hashes. Shingles whose four-byte keys collide are counted together, which can only
overestimate their frequency, so no similar pair is missed.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from mirrorline.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    value_counts,
    unpack_bytes,
)
from mirrorline.llm.frames import repartition_by_group
from mirrorline.llm.texts import as_objects, split_words

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEVELS_PER_DOUBLING = 6

_COUNTS_SCHEMA = "chunk int, owner int, keys binary, counts binary"
_FREQUENCY_LEVELS_SCHEMA = "chunk int, owner int, levels binary"
_SHINGLE_SETS_SCHEMA = "doc_id long, text_hash long, size long, fingerprint binary, shared array<long>, commonness double"


def build_shingle_sets(
    texts: pa.ChunkedArray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, with per-text offsets."""
    words = split_words(pc.ascii_lower(texts).combine_chunks())
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_objects(words.vocabulary.cast(pa.binary()))),
        np.uint64,
    )
    sets = []
    for sequence in np.split(word_hashes[words.codes], words.offsets[1:-1]):
        width = min(n_words, len(sequence))
        hashes = sequence[: len(sequence) - width + 1].copy()
        for shift in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes += sequence[shift : shift + len(hashes)]
        hashes.sort()
        is_new = hashes[1:] != hashes[:-1]
        sets.append(hashes if is_new.all() else hashes[np.append(True, is_new)])
    return np.concatenate(sets), lengths_to_offsets([len(hashes) for hashes in sets])


def _aggregate_frequency_levels(partial_counts: pa.Table) -> pa.Table:
    """Sum one owner's partial counts into log-scaled document frequencies, where level 0 means one document."""
    keys, offsets = unpack_bytes(partial_counts["keys"])
    _, inverse = np.unique(keys.view("<u4"), return_inverse=True)
    totals = np.bincount(inverse, unpack_bytes(partial_counts["counts"])[0])
    levels = np.minimum(np.ceil(_LEVELS_PER_DOUBLING * np.log2(totals)), 255).astype(
        np.uint8
    )
    return partial_counts.select(["chunk", "owner"]).append_column(
        "levels", pack_bytes(levels[inverse], offsets // 4)
    )


def find_shared_shingles(
    texts: DataFrame, n_words: int, threshold: Fraction, chunk_bytes: int
) -> DataFrame:
    """Compute the ``size``, ``fingerprint`` and ``shared`` shingles of each document's shingle set.

    The input has columns ``doc_id, text_hash, text`` and is read twice. ``shared`` is empty if the shared
    fraction of the set is below ``threshold``, since no other set can then be similar to it.
    ``commonness`` is the mean frequency level of the set's shingles.
    """
    n_bytes = texts.agg(F.sum(octet_length("text") + 100)).first()[0] or 0
    n_chunks = n_bytes // chunk_bytes + 1

    def count_shingles(docs: pa.Table) -> pa.Table:
        hashes, counts = value_counts(build_shingle_sets(docs["text"], n_words)[0])
        owners, lengths = value_counts((hashes >> 32) * n_chunks >> 32)
        columns = {
            "chunk": pa.repeat(docs["chunk"][0], len(owners)),
            "owner": owners.astype(np.int32),
            "keys": pack_bytes(hashes.astype("<u4"), lengths_to_offsets(lengths)),
            "counts": pack_bytes(
                np.minimum(counts, 255).astype(np.uint8), lengths_to_offsets(lengths)
            ),
        }
        return pa.table(columns)

    def prune_sets(docs: pa.Table, chunk_levels: pa.Table) -> pa.Table:
        hashes, offsets = build_shingle_sets(docs["text"], n_words)
        levels = unpack_bytes(chunk_levels.sort_by("owner")["levels"])[0][
            np.unique(hashes, return_inverse=True)[1]
        ]
        fingerprints, shared, mean_levels = [], [], []
        for shingles, level in zip(
            np.split(hashes.view(np.int64), offsets[1:-1]),
            np.split(levels, offsets[1:-1]),
        ):
            n_shared = np.count_nonzero(level)
            is_candidate = (
                n_shared > 0
                and n_shared * threshold.denominator
                >= len(shingles) * threshold.numerator
            )
            fingerprints.append(xxhash.xxh3_128_digest(shingles))
            shared.append(
                shingles[np.argsort(level, kind="stable")[-n_shared:]]
                if is_candidate
                else shingles[:0]
            )
            mean_levels.append(level.mean() if is_candidate else 0.0)
        columns = {
            "doc_id": docs["doc_id"],
            "text_hash": docs["text_hash"],
            "size": np.diff(offsets),
            "fingerprint": fingerprints,
            "shared": pack_lists(
                np.concatenate(shared),
                lengths_to_offsets([len(shingles) for shingles in shared]),
            ),
            "commonness": mean_levels,
        }
        return pa.table(columns)

    chunk = pmod(xxhash64("doc_id", "text_hash"), lit(n_chunks)).cast("int")
    chunked = repartition_by_group(
        texts.withColumn("chunk", chunk), "chunk", n_chunks, chunk_bytes
    )
    counts = chunked.groupBy("chunk").applyInArrow(count_shingles, _COUNTS_SCHEMA)
    levels_df = (
        repartition_by_group(counts, "owner", n_chunks, chunk_bytes)
        .groupBy("owner")
        .applyInArrow(_aggregate_frequency_levels, _FREQUENCY_LEVELS_SCHEMA)
    )
    levels_df = repartition_by_group(
        levels_df.withColumnRenamed("chunk", "asker"), "asker", n_chunks, chunk_bytes
    )
    return (
        chunked.groupBy("chunk")
        .cogroup(levels_df.groupBy("asker"))
        .applyInArrow(prune_sets, _SHINGLE_SETS_SCHEMA)
    )
