"""Vectorized word splitting and tokenization of text batches. Expensive steps run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mirrorline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_bytes,
    pack_lists,
    value_counts,
    unpack_bytes,
    unpack_lists,
)

CHUNK_BYTES = 4 << 20
TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"

_ASCII_TERM_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = 4000
) -> Iterator[slice]:
    """Yield slices of whole texts that fit the byte and row limits. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_end = np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        end = int(np.clip(max_end, start + 1, start + max_rows))
        yield slice(start, end)
        start = end


def as_objects(texts: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded word sequences: ``codes`` index into ``vocabulary``, and ``offsets`` delimit the texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(text index, code, count)`` arrays for the distinct words of each text, ordered by text."""
        keys, occurrences = value_counts(
            offsets_to_parent_indices(self.offsets) << 32 | self.codes
        )
        return keys >> 32, keys & 0xFFFFFFFF, occurrences


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on runs of ASCII whitespace (space and U+0009 to U+000D)."""
    trimmed = pc.ascii_trim_whitespace(texts)
    non_empty = pc.not_equal(trimmed, "")
    words = pc.ascii_split_whitespace(trimmed.filter(non_empty))
    lengths = np.zeros(len(texts), np.int64)
    lengths[non_empty.to_numpy(zero_copy_only=False)] = words.value_lengths().to_numpy()
    encoded = words.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase terms: runs of Unicode letters, marks and digits."""
    data, offsets = unpack_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_ASCII_TERM_BYTES), np.uint8)
    words = split_words(pack_bytes(normalized, offsets).view(pa.string()))
    # Normalize non-ASCII characters on the vocabulary only, and apply the regex only where needed.
    lowered = pc.utf8_lower(words.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowered))
    cleaned = pc.replace_substring_regex(
        lowered.filter(has_non_alnum), f"[^{TERM_CHARACTERS}]+", " "
    )
    terms = split_words(pc.replace_with_mask(lowered, has_non_alnum, cleaned))
    codes, word_offsets = unpack_lists(
        pack_lists(terms.codes, terms.offsets).take(words.codes)
    )
    return TokenizedTexts(terms.vocabulary, codes, word_offsets[words.offsets])


class SegmentEncoder:
    """Tokenizes texts by splitting at boundaries no token can span and encoding each distinct segment once.

    ``find_boundaries`` flags the UTF-8 bytes before which it is safe to split; it may look one byte ahead.
    ``encode_segments`` returns each segment's token ids. These are cached, and the cache is cleared once
    it exceeds ``cache_bytes``.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_segments: Callable[[pa.Array], pa.ListArray],
        cache_bytes: int = 32 << 20,
    ) -> None:
        self._boundaries = find_boundaries
        self._encode_segments = encode_segments
        self._cache_bytes = cache_bytes
        self._forget()

    def _forget(self) -> None:
        self._segments, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _look_up(self, segments: pa.Array) -> pa.ListArray:
        if self._segments.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget()
        # Build the hash table on the batch and probe it with the cache, because the batch is smaller.
        batch_indices = pc.index_in(self._segments, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._segments) + np.arange(len(misses))
            new_segments = segments.take(misses)
            self._segments = pa.concat_arrays([self._segments, new_segments])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_segments(new_segments)]
            )
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = unpack_bytes(texts)
        is_boundary = np.append(self._boundaries(data), False)
        # Ignore a boundary at a text's last byte, where the lookahead read into the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = pack_bytes(data, bounds).view(pa.string()).dictionary_encode()
        encoded = self._look_up(segments.dictionary).take(segments.indices)
        return pack_lists(
            encoded.values, encoded.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        )
