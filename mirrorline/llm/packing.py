"""Pack documents into training sequences using a cutting-stock plan.

Documents are tokenized once and split into pieces that fit in a sequence. Only the histogram of piece
lengths is collected to the driver. The resulting plan defines numbered slots for each length; pieces of
that length are ranked, and rank n is assigned to slot n. Token ids are shuffled only when full sequences
are requested.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
)

from mirrorline.llm.cutting_stock import bucket_lengths, plan_patterns
from mirrorline.llm.frames import checkpoint_to_parquet
from mirrorline.llm.tokens import ID_BYTES, tokenize
from mirrorline.operators.running import block_id, with_running_totals

_MIN_SPLIT_TOKENS = 16
_DOCUMENT_COLUMNS = ("row", "doc_id", "doc_tokens")


@dataclass(frozen=True)
class Packing:
    """Document pieces and their assignments to training sequences.

    ``pieces`` has ``row, doc_id, doc_tokens, start, length, ids``, where ``row`` identifies the input row.
    ``places`` holds the ``sequence_id`` and ``offset`` of each piece, keyed by ``row`` and ``start``.
    """

    pieces: DataFrame
    places: DataFrame
    capacity: int

    def place(self, pieces: DataFrame) -> DataFrame:
        """Join ``sequence_id`` and ``offset`` onto the pieces, or onto a projection of them."""
        return pieces.join(self.places, ["row", "start"]).drop("row")

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return ``sequence_id, doc_ids, lengths, ids``, padded to capacity unless the token count is a power of two."""
        parts = array_sort(
            collect_list(struct("offset", "doc_id", "length", "ids"))
        ).alias("parts")
        grouped = (
            self.place(self.pieces)
            .groupBy("sequence_id")
            .agg(parts, F.sum("length").alias("n_tokens"))
        )
        concatenated_ids = aggregate(
            "parts.ids", lit(b""), lambda acc, piece: concat(acc, piece)
        )
        padded_length = (
            when(bit_count("n_tokens") == 1, col("n_tokens"))
            .otherwise(self.capacity)
            .cast("int")
        )
        ids = rpad(
            concatenated_ids,
            padded_length * ID_BYTES,
            lit(pad_id.to_bytes(ID_BYTES, "little")),
        ).alias("ids")
        doc_ids = col("parts.doc_id").alias("doc_ids")
        lengths = col("parts.length").alias("lengths")
        return grouped.select("sequence_id", doc_ids, lengths, ids)


class _PackingPlan(NamedTuple):
    pieces: DataFrame
    lengths: np.ndarray
    widths: np.ndarray
    patterns: list[tuple[np.ndarray, int]]

    @property
    def n_sequences(self) -> int:
        return sum(n_uses for _, n_uses in self.patterns)

    def classes(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table from piece ``length`` to bucket ``width``, with at most ``capacity`` rows."""
        bucket_widths = self.widths[np.searchsorted(self.widths, self.lengths)]
        return spark.createDataFrame(
            pa.table({"length": self.lengths, "width": bucket_widths})
        )

    def runs(self, spark: SparkSession) -> DataFrame:
        """Return the range of piece ranks assigned to each pattern and width, with a few rows per pattern."""
        rank_ranges = []
        n_assigned = np.zeros(len(self.widths), np.int64)
        first_sequence = 0
        for pattern, n_uses in self.patterns:
            for bucket in np.flatnonzero(pattern):
                end_rank = n_assigned[bucket] + n_uses * pattern[bucket]
                rank_ranges.append(
                    (
                        self.widths[bucket],
                        n_assigned[bucket],
                        end_rank,
                        pattern[bucket],
                        first_sequence,
                    )
                )
            n_assigned = n_assigned + n_uses * pattern
            first_sequence = first_sequence + n_uses
        columns = ["width", "first_rank", "end_rank", "per_sequence", "first_sequence"]
        return spark.createDataFrame(
            pa.table(
                list(np.array(rank_ranges, np.int64).reshape(-1, len(columns)).T),
                columns,
            )
        )


def _split_documents(docs: DataFrame, capacity: int) -> DataFrame:
    """Split ``doc_id, ids`` rows into pieces at multiples of ``capacity``."""
    # Bind ids to a lambda variable: a column reference would copy a long document once per piece.
    pieces_expr = f"""
        transform(array(ids), whole -> transform(
            sequence(0, doc_tokens - 1, {capacity}),
            start -> struct(start, substring(whole, start * {ID_BYTES} + 1, {capacity * ID_BYTES}))
        ))[0]
    """
    n_tokens = expr(f"octet_length(ids) DIV {ID_BYTES}")
    indexed_docs = docs.withColumns(
        {"row": monotonically_increasing_id(), "doc_tokens": n_tokens}
    )
    pieces = indexed_docs.filter("doc_tokens > 0").selectExpr(
        *_DOCUMENT_COLUMNS, f"inline({pieces_expr}) AS (start, ids)"
    )
    return pieces.withColumn("length", n_tokens)


def _subdivide_pieces(pieces: DataFrame, capacity: int, split_depth: int) -> DataFrame:
    """Split partial pieces into chunks of 1/2, 1/4, ... of ``capacity`` where they fit, for ``split_depth`` levels."""
    length = col("length")
    remainder, split_points = length % capacity, []
    for level in range(1, split_depth + 1):
        remainder %= capacity >> level
        split_points.append(length - remainder)
    with_bounds = pieces.withColumn(
        "bounds", array_distinct(array(lit(0), *split_points, length))
    )
    spans_expr = "transform(slice(bounds, 2, size(bounds)), (high, index) -> struct(bounds[index], high))"
    return with_bounds.selectExpr(
        "*", f"inline({spans_expr}) AS (low, high)"
    ).selectExpr(
        *_DOCUMENT_COLUMNS,
        "start + low AS start",
        f"substring(ids, low * {ID_BYTES} + 1, (high - low) * {ID_BYTES}) AS ids",
        "high - low AS length",
    )


def _choose_plan(
    coarse_pieces: DataFrame, capacity: int, max_padding: float, max_buckets: int
) -> _PackingPlan:
    """Return the plan with the fewest splits within ``max_padding``, or else the one with the fewest sequences."""
    plans = []
    for split_depth in range(max((capacity // _MIN_SPLIT_TOKENS).bit_length(), 1)):
        pieces = (
            _subdivide_pieces(coarse_pieces, capacity, split_depth)
            if split_depth
            else coarse_pieces
        )
        histogram = pieces.groupBy("length").count().toArrow().sort_by("length")
        lengths, counts = (column.to_numpy() for column in histogram.columns)
        widths, demand = bucket_lengths(lengths, counts, max_buckets)
        plans.append(
            _PackingPlan(
                pieces, lengths, widths, plan_patterns(widths, demand, capacity)
            )
        )
        if (plans[-1].n_sequences - 1) * capacity * (
            1 - max_padding
        ) < lengths @ counts:
            break
    return min(plans, key=lambda plan: plan.n_sequences)


def pack_ids(
    docs: DataFrame,
    capacity: int = 2048,
    id_column: str = "doc_id",
    ids_column: str = "ids",
    max_padding: float = 0.01,
    max_buckets: int = 256,
) -> Packing:
    """Pack documents whose token ids are stored as little-endian 32-bit integers in a binary column.

    Every token belongs to exactly one piece, and offsets are contiguous from 0. Documents are split only
    at multiples of ``capacity``, unless the padding ratio would exceed ``max_padding``. Piece lengths are
    rounded up into at most ``max_buckets`` buckets for the linear program.

    Each row is a separate document, even with a null or duplicate id. Pieces of equal length are ranked
    in input order. Rows without tokens produce no pieces, other columns are ignored, and empty input
    produces empty output.
    """
    if capacity < 1 or max_buckets < 1:
        raise ValueError(
            "Packing needs a capacity and a number of length classes of at least 1."
        )
    coarse_pieces = checkpoint_to_parquet(
        _split_documents(
            docs.select(col(id_column).alias("doc_id"), col(ids_column).alias("ids")),
            capacity,
        )
    )
    plan = _choose_plan(coarse_pieces, capacity, max_padding, max_buckets)

    bucketed = plan.pieces.select("row", "start", "length").join(
        broadcast(plan.classes(docs.sparkSession)), "length"
    )
    ranked = with_running_totals(
        bucketed, ["width"], ["row", "start"], block_id("row"), pieces=lit(1)
    )
    assigned = (
        ranked.join(broadcast(plan.runs(docs.sparkSession)), "width")
        .filter("first_rank <= pieces_before AND pieces_before < end_rank")
        .withColumn(
            "sequence_id",
            expr("first_sequence + (pieces_before - first_rank) DIV per_sequence"),
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("length"), "row", "start"
    )
    offset = (F.sum("length").over(sequence_window) - col("length")).alias("offset")
    return Packing(
        plan.pieces, assigned.select("row", "start", "sequence_id", offset), capacity
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Packing:
    """Tokenize full texts and pack them with :func:`pack_ids`. A null or empty text encodes to just ``eos_id``."""
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    return pack_ids(tokenize(texts, tokenizer_path, eos_id), capacity)
