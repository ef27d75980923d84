"""Tokenize documents using a ``tokenizers`` file loaded on the driver."""

from __future__ import annotations

import json
import os
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from mirrorline.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    unpack_bytes,
    unpack_lists,
)
from mirrorline.llm.frames import Annotator, annotate
from mirrorline.llm.texts import SegmentEncoder, as_objects

ID_BYTES = 4

# Whitespace is an ASCII control character, a space, or a UTF-8 sequence with one of these four lead bytes.
_WHITESPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"


def _bytes_isin(data: np.ndarray, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(value in members for value in range(256))), bool
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer regex splits regardless of context."""
    space_before_word = (data == ord(" ")) & ~np.roll(
        _bytes_isin(data, _WHITESPACE_LEAD_BYTES), -1
    )
    line_end = (data == ord("\n")) & np.roll((data > 32) & (data < 127), 1)
    punct_after_word = _bytes_isin(data, b".,;:!?") & np.roll(
        _bytes_isin(data, string.ascii_letters.encode()), 1
    )
    return space_before_word | line_end | punct_after_word


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and all(token["special"] for token in config["added_tokens"])
    )


def tokenize(
    docs: DataFrame, tokenizer_path: str, eos_id: int, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``ids``: the full text's token ids followed by ``eos_id``, packed as little-endian uint32.

    Null text is treated as empty. Special token strings within a text are encoded as ordinary text.
    Byte-level tokenizers encode each distinct word once per task; other tokenizers encode whole texts.
    """
    driver_tokenizer = Tokenizer.from_file(tokenizer_path)
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    tokenizer_json = driver_tokenizer.to_str()
    is_byte_level = _uses_byte_level_pretokenizer(json.loads(tokenizer_json))
    token_lengths = np.array(
        [
            len(driver_tokenizer.id_to_token(i) or "")
            for i in range(driver_tokenizer.get_vocab_size())
        ]
    )

    def create_annotator() -> Annotator:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            encodings = tokenizer.encode_batch_fast(
                as_objects(texts), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

        def encode_words(words: pa.Array) -> pa.ListArray:
            batches = [
                as_objects(words[start : start + 256])
                for start in range(0, len(words), 256)
            ]
            encodings = tokenizer.encode_batch_fast(
                batches, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.concatenate(
                [encoding.ids for encoding in encodings], dtype=np.int32
            )
            return pack_lists(
                ids,
                np.searchsorted(
                    lengths_to_offsets(token_lengths[ids]), unpack_bytes(words)[1]
                ),
            )

        encode = (
            SegmentEncoder(_find_word_boundaries, encode_words).encode
            if is_byte_level
            else encode_texts
        )

        def encode_with_eos(texts: pa.Array) -> list[pa.Array]:
            ids, offsets = unpack_lists(encode(texts))
            return [
                pack_bytes(
                    np.insert(ids, offsets[1:], eos_id).astype("<u4"),
                    offsets + np.arange(len(offsets)),
                )
            ]

        return encode_with_eos

    return annotate(docs, text_column, create_annotator, "ids binary")
