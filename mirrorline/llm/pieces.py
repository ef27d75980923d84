"""Encode and decode text with a SentencePiece BPE model, using a prefix table.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that
running BPE on the pair's text yields the same two tokens. The encoding of a prefix therefore ends in the
unique token that matches there and is compatible with the last token of the preceding prefix. An
Aho-Corasick automaton finds the matches, a table stores the last token of every prefix, and the ids are
recovered by backtracking (van Antwerpen and Neubeck, "So many tokens, so little time").

The ``sentencepiece`` package is only used to load the model file on the driver.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce

from mirrorline.llm.arrays import pack_bytes, pack_lists, unpack_bytes, unpack_lists
from mirrorline.llm.frames import Annotator, annotate
from mirrorline.llm.texts import SegmentEncoder, as_objects

SPACE_MARK = "▁"

# Prefix table sentinel for the start of a segment and the position after an out-of-vocabulary character.
_NO_TOKEN = -1
_NO_MERGE = -math.inf
# Detects models that normalize text, collapse whitespace or use a different tokenization algorithm.
_PROBE_TEXT = "  Internationalisation Ａﬁ\u00a0e\u0301\t\n 2024   unbelievably\u200b tokenisers \U0001f9ea "


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary with space marks replaced by spaces. ``ids`` maps mergeable pieces; others are accessed by id."""

    ids: dict[str, int]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file, which must be a BPE model with byte fallback and no normalization."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        all_ids = range(processor.get_piece_size())
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        special_tokens = {token: bytes([value]) for value, token in enumerate(byte_ids)}
        special_tokens |= {
            i: processor.decode([i]).encode()
            for i in all_ids
            if processor.is_control(i) or processor.is_unknown(i)
        }
        pieces = [processor.id_to_piece(i).replace(SPACE_MARK, " ") for i in all_ids]
        ids = {pieces[i]: i for i in all_ids if i not in special_tokens}
        surfaces = [special_tokens.get(i, pieces[i].encode()) for i in all_ids]
        model = cls(ids, [processor.get_score(i) for i in all_ids], surfaces, byte_ids)
        has_base_tokens = (
            all(map(processor.is_byte, byte_ids)) and set("".join(ids)) <= ids.keys()
        )
        if not has_base_tokens or PieceEncoder(model).encode(
            pa.array([_PROBE_TEXT])
        ).to_pylist() != [processor.encode(_PROBE_TEXT)]:
            raise ValueError(
                f"{path} is not a merge-type model with byte fallback and without normalization."
            )
        return model


class PieceEncoder:
    """Per-task BPE encoder that holds the automaton and caches compatibility checks and encoded segments."""

    _MAX_REMEMBERED_PAIRS = 500_000

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._automaton = ahocorasick.Automaton()
        for piece, token in model.ids.items():
            self._automaton.add_word(piece, (token, len(piece), {}))
        self._automaton.make_automaton()
        self._lengths = {token: len(piece) for piece, token in model.ids.items()}
        self._histories: dict[int, list[tuple[str, str, float]]] = {}
        self._n_remembered = 0
        # 0xFF is a safe separator: no piece contains it, and byte pairs that include it never occur in text.
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in model.ids), np.uint8
        )
        self._separable = np.ones((256, 256), bool)
        self._separable[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self._separable[:, 0x80:0xC0] = False
        self._segments = SegmentEncoder(self._boundaries, self._encode_segments)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, prepending a space to non-empty texts."""
        space_mark = SPACE_MARK.encode()
        prefixed_texts = [
            text and b" " + text.replace(space_mark, b" ")
            for text in as_objects(texts.cast(pa.binary()))
        ]
        return self._segments.encode(pa.array(prefixed_texts, pa.binary()))

    def _boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: character boundaries whose adjacent byte pair occurs in no piece."""
        return self._separable.ravel().take(
            np.roll(data, 1).astype(np.uint16) << 8 | data
        )

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        if self._n_remembered > self._MAX_REMEMBERED_PAIRS:
            self._n_remembered = 0
            for _, _, compatibility_cache in self._automaton.values():
                compatibility_cache.clear()
        encoded = [
            self._read_backwards(segment, self.prefix_table(segment))
            for segment in as_objects(segments)
        ]
        return pa.array(encoded, pa.list_(pa.int32()))

    def prefix_table(self, text: str) -> list[int]:
        """Return the last token in the encoding of each prefix of ``text``, indexed by prefix length from 0."""
        table = [_NO_TOKEN] * (len(text) + 1)
        last_resolved = -1
        for end_index, (token, length, compatibility_cache) in self._automaton.iter(
            text
        ):
            if end_index != last_resolved:
                previous_token = table[end_index + 1 - length]
                is_compatible = compatibility_cache.get(previous_token)
                if is_compatible is None:
                    is_compatible = compatibility_cache[previous_token] = (
                        self.compatible(previous_token, token)
                    )
                    self._n_remembered += 1
                if is_compatible:
                    table[end_index + 1], last_resolved = token, end_index
        return table

    def _read_backwards(self, text: str, table: list[int]) -> list[int]:
        ids, end = [], len(text)
        while end:
            token = table[end]
            if token == _NO_TOKEN:
                end -= 1
                ids.extend(
                    self._model.byte_ids[value]
                    for value in reversed(text[end].encode())
                )
            else:
                end -= self._lengths[token]
                ids.append(token)
        return ids[::-1]

    def compatible(self, left: int, right: int) -> bool:
        """Return whether running BPE on the concatenated text of two tokens yields the same two tokens.

        Each token's merges are replayed in score order, leftmost first on ties. The pair is incompatible
        if a merge across the token boundary would ever take priority.
        """
        right_steps = self._history(right)
        if left == _NO_TOKEN or not right_steps:
            return bool(right_steps)
        left_steps, i, j = self._history(left), 0, 0
        while True:
            (_, left_end, left_score), (right_start, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._score(left_end + right_start)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _score(self, piece: str) -> float:
        token = self._model.ids.get(piece)
        return _NO_MERGE if token is None else self._model.scores[token]

    def _history(self, token: int) -> list[tuple[str, str, float]]:
        """Return ``(first symbol, last symbol, next merge score)`` per merge step, or [] for an unreachable token."""
        if token not in self._histories:
            symbols = list(self._model.surfaces[token].decode())
            steps = []
            while True:
                scores = [self._score(a + b) for a, b in pairwise(symbols)]
                best_score = max(scores, default=_NO_MERGE)
                steps.append((symbols[0], symbols[-1], best_score))
                if best_score == _NO_MERGE:
                    break
                index = scores.index(best_score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._histories[token] = steps if len(symbols) == 1 else []
        return self._histories[token]


class PieceDecoder:
    """Decodes token ids back to text."""

    def __init__(self, model: PieceModel) -> None:
        self._n_ids = len(model.surfaces)
        self._is_silent = np.array([not surface for surface in model.surfaces])
        # The second half of the lookup holds each piece's start-of-text form, without the space added by encoding.
        initial_surfaces = list(model.surfaces)
        for piece, token in model.ids.items():
            initial_surfaces[token] = piece.removeprefix(" ").encode()
        self._surfaces = pa.array(model.surfaces + initial_surfaces, pa.binary())

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = unpack_lists(encoded)
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._n_ids:
            raise ValueError("An id lies outside the model's vocabulary.")
        control_positions = np.flatnonzero(self._is_silent[ids])
        ids = np.delete(ids, control_positions)
        offsets = offsets - np.searchsorted(control_positions, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += self._n_ids
        data, byte_offsets = unpack_bytes(self._surfaces.take(ids))
        # Split at control tokens so that the bytes on either side are not decoded as one character.
        bounds = np.union1d(
            offsets, control_positions - np.arange(len(control_positions))
        )
        segments = _decode_utf8(pack_bytes(data, byte_offsets[bounds]))
        return pc.binary_join(
            pack_lists(segments, np.searchsorted(bounds, offsets)), ""
        )


def _decode_utf8(segments: pa.Array) -> pa.Array:
    try:
        return segments.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            segment.decode(errors="surrogateescape") for segment in as_objects(segments)
        )
        return pa.array(
            [re.sub("[\udc80-\udcff]", "\ufffd", segment) for segment in escaped]
        )


def encode_texts(
    docs: DataFrame, model: PieceModel, text_column: str = "text", decoded: bool = False
) -> DataFrame:
    """Add ``ids``, without BOS or EOS tokens, and optionally the round-trip ``decoded`` text in the same pass.

    Null or empty texts produce no ids. Texts are encoded in linear time without truncation. Rows are
    encoded independently, so duplicates are preserved. Existing columns are kept unless they have the
    same name as an output column.
    """

    def create_annotator() -> Annotator:
        encoder = PieceEncoder(model)
        decoder = PieceDecoder(model)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids = encoder.encode(texts)
            return [ids, decoder.decode(ids)] if decoded else [ids]

        return encode

    return annotate(
        docs,
        text_column,
        create_annotator,
        "ids array<int>, decoded string" if decoded else "ids array<int>",
    )


def decode_ids(df: DataFrame, model: PieceModel, ids_column: str = "ids") -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from each row's token ids.

    Null lists, null ids and control tokens decode to the empty string. Each invalid UTF-8 byte is
    replaced with U+FFFD. An out-of-vocabulary id fails the job.
    """
    decoder = PieceDecoder(model)

    def decode(encoded: pa.Array) -> pa.Array:
        return decoder.decode(encoded)

    ids = coalesce(array_compact(ids_column), array()).cast("array<int>")
    return df.withColumn("decoded", arrow_udf(decode, "string")(ids))
