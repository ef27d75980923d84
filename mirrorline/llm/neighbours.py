"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, "MI-File").

Each vector is represented by its nearest pivots in rank order, and is added to each of those pivots'
posting lists along with the pivot's rank. Vectors with similar directions rank the pivots similarly, so a
query scans the posting lists of its own nearest pivots, ranks the candidates by Spearman's footrule
distance, and computes exact scores only for the top candidates.

The inverted index is sharded by row rather than by pivot to avoid skew: the load from a hot pivot or a
heavily duplicated vector is spread evenly across shards. Queries are sent to every shard in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from mirrorline.llm.arrays import InvertedLists, pack_bytes, unpack_bytes, unpack_lists
from mirrorline.llm.frames import checkpoint_to_parquet

_ROWS_PER_PRODUCT = 1024
_REPULSION_STEPS = 2
# Rerank every row whose footrule similarity is at least this fraction of the k-th best, with no cap on the count.
_NEAR_TIE_THRESHOLD = 0.8


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``vec_id, vector`` for rows with a non-null id and a finite, non-zero vector without null elements."""
    vectors = df.select(
        col(id_column).cast("long").alias("vec_id"), col(vector_column).alias("vector")
    )
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return vectors.filter(
        isnotnull("vec_id") & is_finite & exists("vector", lambda value: value != 0)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded or truncated to ``dim`` columns."""
    values, offsets = unpack_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(dim, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]


def _build_pivots(sample: np.ndarray, n_pivots: int, seed: int) -> np.ndarray:
    """Build unit-norm pivots: initialize from the sample, fill the remainder randomly, then spread them apart.

    Evenly distributed pivots are more informative than pivots clustered around a heavily duplicated vector.
    """
    pivots = np.random.default_rng(seed).normal(
        size=(n_pivots, sample.shape[1])
    ) / math.sqrt(sample.shape[1])
    pivots[: len(sample)] += sample / np.hypot.reduce(
        sample, axis=1, keepdims=True, initial=0
    )
    for _ in range(_REPULSION_STEPS):
        u, _, vt = np.linalg.svd(pivots - pivots.mean(axis=0), full_matrices=False)
        pivots = u @ vt
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    return pivots


def _with_permutations(
    vectors: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    """Add ``permutation``: the indices of each vector's ``prefix_length`` nearest pivots, packed as uint16."""

    def compute_permutations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_PRODUCT):
                similarities = (
                    _to_matrix(
                        batch[start : start + _ROWS_PER_PRODUCT], pivots.shape[1]
                    )
                    @ pivots.T
                )
                nearest = np.argsort(-similarities, axis=1)[:, :prefix_length].astype(
                    "<u2"
                )
                yield pack_bytes(
                    nearest.ravel(), np.arange(len(nearest) + 1) * prefix_length
                )

    return vectors.withColumn(
        "permutation", arrow_udf(compute_permutations, "binary")("vector")
    )


def _unpack_permutations(table: pa.Table) -> np.ndarray:
    return unpack_bytes(table["permutation"])[0].view("<u2").reshape(len(table), -1)


class PivotInvertedIndex:
    """Inverted index for one shard, mapping each pivot to the rows whose prefix contains it and its rank weights."""

    def __init__(self, permutations: np.ndarray, n_pivots: int) -> None:
        self._n_rows, self._length = permutations.shape
        postings = InvertedLists(permutations.ravel(), n_pivots)
        rows, positions = np.divmod(postings.order, self._length)
        self._rows = np.split(rows, postings.starts[1:-1])
        self._leads = np.split(
            (self._length - positions).astype(np.uint16), postings.starts[1:-1]
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance: the sum of absolute rank differences over all pivots.

        A missing pivot is ranked just past the end of the prefix, so rows with no shared pivot all get the
        maximum distance. Each shared pivot subtracts twice its smaller weight (prefix length minus position).
        """
        pivots = permutation.tolist()
        rows = np.concatenate([self._rows[pivot] for pivot in pivots])
        row_weights = [self._leads[pivot] for pivot in pivots]
        query_weights = np.arange(self._length, 0, -1, dtype=np.uint16).repeat(
            list(map(len, row_weights))
        )
        overlap = np.bincount(
            rows, np.minimum(np.concatenate(row_weights), query_weights), self._n_rows
        )
        return self._length * (self._length + 1) - 2 * overlap


@dataclass(frozen=True)
class PermutationIndex:
    """Permutation index over ``pivots``. ``rows`` holds ``vec_id, vector, permutation`` for each indexed vector."""

    pivots: np.ndarray
    prefix_length: int
    rows: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        n_pivots: int = 1024,
        prefix_length: int = 96,
        seed: int = 0,
    ) -> PermutationIndex:
        """Build an index over all valid rows. Only pivot selection uses a sample, of at most ``n_pivots`` rows.

        A row is skipped if its id is null, or if its vector is null, empty, zero or has a null or
        non-finite element. Shorter vectors are treated as zero-padded. Duplicate rows are all
        indexed, and other columns are ignored.
        """
        if not 1 <= prefix_length < n_pivots <= 1 << 16:
            raise ValueError(
                "There must be more pivots than a prefix holds, and at most 65,536."
            )
        valid_vectors = _select_valid_vectors(vectors, id_column, vector_column)
        dim = valid_vectors.agg(F.max(size("vector"))).first()[0] or 1
        sample = (
            valid_vectors.orderBy(xxhash64("vec_id", "vector", lit(seed)))
            .limit(n_pivots)
            .toArrow()
        )
        pivots = _build_pivots(_to_matrix(sample["vector"], dim), n_pivots, seed)
        return cls(
            pivots,
            prefix_length,
            checkpoint_to_parquet(
                _with_permutations(valid_vectors, pivots, prefix_length)
            ),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        exclude_self: bool = True,
        rerank_share: float = 0.08,
        min_rerank_factor: int = 16,
        shard_rows: int = 16_384,
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's ``k`` approximate nearest neighbours.

        ``score`` is the exact inner product, and ties are broken by the smaller id. Each shard reranks its
        top ``rerank_share`` of rows by footrule (at least ``min_rerank_factor * k`` rows), plus any near
        ties with the top candidates. A share of 1 makes the search exact. Each task holds about
        ``shard_rows`` indexed rows and as many queries.

        Invalid queries (see :meth:`build`) and an empty index produce no rows. Results for queries with
        the same id are merged, and neighbours are deduplicated by id, keeping the highest score.
        """
        encoded_queries = checkpoint_to_parquet(
            _with_permutations(
                _select_valid_vectors(queries, id_column, vector_column),
                self.pivots,
                self.prefix_length,
            )
        )
        n_shards, n_blocks = (
            df.count() // shard_rows + 1 for df in (self.rows, encoded_queries)
        )
        n_pivots, dim = self.pivots.shape

        def partition_and_replicate(
            df: DataFrame,
            bucket_column: str,
            n_buckets: int,
            replica_column: str,
            n_replicas: int,
        ) -> DataFrame:
            bucketed = df.withColumn(
                bucket_column, pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")
            )
            replicated = bucketed.withColumn(
                replica_column, explode(sequence(lit(0), lit(n_replicas - 1)))
            )
            return replicated.repartition(2 * n_shards * n_blocks, "shard", "block")

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            rerank_depth = max(
                min_rerank_factor * k, math.ceil(rerank_share * len(shard))
            )
            matches = (
                _search_shard(
                    shard, query_block, n_pivots, dim, k, rerank_depth, exclude_self
                )
                if len(shard) and len(query_block)
                else ()
            )
            empty_columns = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            pairs = pa.table(
                [np.concatenate(chunks) for chunks in zip(empty_columns, *matches)],
                ["query_id", "vec_id", "score"],
            )
            # Both sides are hash-partitioned by id, so id pairs can be deduplicated within this group.
            deduplicated = pairs.group_by(
                ["query_id", "vec_id"], use_threads=False
            ).aggregate([("score", "max")])
            return deduplicated.rename_columns({"score_max": "score"})

        shards = partition_and_replicate(
            self.rows, "shard", n_shards, "block", n_blocks
        ).groupBy("shard", "block")
        query_blocks = partition_and_replicate(
            encoded_queries, "block", n_blocks, "shard", n_shards
        ).groupBy("shard", "block")
        matches = shards.cogroup(query_blocks).applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


def _kth_largest(values: np.ndarray, k: int) -> float:
    index = max(len(values) - k, 0)
    return np.partition(values, index)[index]


def _search_shard(
    shard: pa.Table,
    query_block: pa.Table,
    n_pivots: int,
    dim: int,
    k: int,
    rerank_depth: int,
    exclude_self: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(query ids, vector ids, scores)`` for each query's approximate nearest neighbours in one shard."""
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["vector"], dim)
    inverted_index = PivotInvertedIndex(_unpack_permutations(shard), n_pivots)
    norms = np.hypot.reduce(vectors, axis=1, initial=0)
    n_duplicates = len(ids) - len(set(ids.tolist()))
    queries = zip(
        query_block["vec_id"].to_numpy(),
        _to_matrix(query_block["vector"], dim),
        _unpack_permutations(query_block),
    )
    for query_id, query, permutation in queries:
        # The footrule only captures direction, so scale by the vector norm to approximate the inner product.
        approx_scores = norms * (
            len(permutation) * (len(permutation) + 1)
            - inverted_index.footrule(permutation)
        )
        is_eligible = ids != query_id if exclude_self else np.ones(len(ids), bool)
        approx_scores[~is_eligible] = 0
        cutoff = min(
            _kth_largest(approx_scores, rerank_depth + n_duplicates),
            _NEAR_TIE_THRESHOLD * _kth_largest(approx_scores, k),
        )
        candidates = np.flatnonzero(is_eligible & (approx_scores >= cutoff))
        # Unlike a matrix product, this sums every row in the same order, so identical vectors get identical scores.
        scores = (vectors[candidates] * query).sum(axis=1)
        top = np.flatnonzero(
            scores >= _kth_largest(np.append(scores, -np.inf), k + n_duplicates)
        )
        top = top[np.lexsort((ids[candidates[top]], -scores[top]))]
        top = top[np.sort(np.unique(ids[candidates[top]], return_index=True)[1])[:k]]
        yield np.full(len(top), query_id), ids[candidates[top]], scores[top]
