"""Uniform random shuffle into exactly sized shards, using a single exchange.

Each shard is split into cells, which are contiguous ranges of slots. A communication matrix gives the
number of rows each input partition sends to each cell. It is sampled from the distribution induced by a
uniform permutation: the multivariate hypergeometric with both margins fixed. Each partition randomly
assigns its rows to cells according to the matrix, and each cell permutes the rows it receives (Gustedt,
"Randomized permutations in a coarse grained parallel environment").

The matrix is never materialized: each task derives its own row from the seed and the partition sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from mirrorline.execution import materialize
from mirrorline.llm.frames import temp_column_name

_MIN_CELLS = 1024
_CELLS_PER_PARTITION = 4


def draw_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, n_draws: int
) -> np.ndarray:
    """Sample ``n_draws`` items without replacement and return the count per category.

    Remains exact beyond NumPy's population limit of 10**9. Items are added to or removed from the sample
    independently until the total is close to ``n_draws``, and the remainder is sampled by index. Every
    step treats all items equally, so the final subset is uniform.
    """
    drawn = np.zeros_like(population)
    while remaining := int(n_draws - drawn.sum()):
        pool = population - drawn if remaining > 0 else drawn
        if abs(remaining) > len(population) // 8:
            delta = rng.binomial(pool, abs(remaining) / pool.sum())
        else:
            indices = rng.choice(pool.sum(), abs(remaining), replace=False)
            delta = np.bincount(
                np.searchsorted(pool.cumsum(), indices, side="right"),
                minlength=len(population),
            )
        drawn += np.sign(remaining) * delta
    return drawn


def sample_cell_counts(
    partition: int, partition_sizes: np.ndarray, cell_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that one partition sends to each cell.

    The partition range is bisected repeatedly, and the cell counts are split randomly between the halves.
    Each split is seeded by its range, so all partitions in that range compute the same split.
    """
    low = 0
    high = len(partition_sizes)
    counts = cell_sizes
    while high - low > 1:
        middle = (low + high) // 2
        left = draw_hypergeometric(
            np.random.default_rng([seed, low, high]),
            counts,
            partition_sizes[low:middle].sum(),
        )
        low, high, counts = (
            (low, middle, left) if partition < middle else (middle, high, counts - left)
        )
    return counts


def _count_partition_rows(df: DataFrame) -> np.ndarray:
    counts = dict(
        df.select(spark_partition_id().alias("partition"))
        .groupBy("partition")
        .count()
        .collect()
    )
    return np.array(
        [counts.get(partition, 0) for partition in range(max(counts, default=0) + 1)],
        np.int64,
    )


def _compute_cell_bounds(n_rows: int, n_shards: int, n_partitions: int) -> np.ndarray:
    """Return one row per shard: the first slot of each cell, followed by the shard size."""
    cells_per_shard = -(
        -max(_MIN_CELLS, _CELLS_PER_PARTITION * n_partitions) // n_shards
    )
    shard_sizes = n_rows // n_shards + (np.arange(n_shards) < n_rows % n_shards)
    return np.outer(shard_sizes, np.arange(cells_per_shard + 1)) // cells_per_shard


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, repeatable: bool = False
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns that assign each row a uniformly random position.

    Shard sizes differ by at most one, and slots are consecutive from 0. Rows are counted before they are
    assigned, so the input is checkpointed unless it is ``repeatable``, meaning that every read yields the
    same partitions and row order, as a file scan does. A task fails if its partition size has changed.
    The result is deterministic for a given seed and partitioning.

    Assignment ignores column values, so nulls, long texts and duplicate rows get no special handling. All
    columns are preserved, except that an existing ``shard`` or ``slot`` is overwritten. Empty input
    produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    df = df if repeatable else materialize(df)
    partition_sizes = _count_partition_rows(df)

    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bounds = _compute_cell_bounds(
            partition_sizes.sum(), n_shards, len(partition_sizes)
        )
        pending = None
        for batch in filter(len, batches):
            if pending is None:
                partition = batch[0].as_py()
                counts = sample_cell_counts(
                    partition, partition_sizes, np.diff(bounds).ravel(), seed
                )
                pending = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
                np.random.default_rng([seed, partition, partition + 1]).shuffle(pending)
            if len(pending) < len(batch) or partition >= len(partition_sizes):
                raise RuntimeError(
                    "A partition has grown since it was counted: the input is not repeatable."
                )
            (shard, cell), pending = (
                np.divmod(pending[: len(batch)], bounds.shape[1] - 1),
                pending[len(batch) :],
            )
            yield pa.StructArray.from_arrays(
                [shard, bounds[shard, cell]], ["shard", "first_slot"]
            )
        if pending is not None and len(pending):
            raise RuntimeError(
                "A partition has shrunk since it was counted: the input is not repeatable."
            )

    cell_col = temp_column_name()
    sort_col = temp_column_name()
    assign_cells_udf = arrow_udf(
        assign_cells, "shard int, first_slot long"
    ).asNondeterministic()
    # Hashing a single long is injective, so the sort keys never tie.
    assigned = df.withColumn(cell_col, assign_cells_udf(spark_partition_id()))
    assigned = assigned.withColumn(
        sort_col, xxhash64(lit(seed), monotonically_increasing_id())
    )
    offset = row_number().over(Window.partitionBy(cell_col).orderBy(sort_col)) - 1
    sharded = assigned.withColumns(
        {"shard": col(cell_col)["shard"], "slot": col(cell_col)["first_slot"] + offset}
    )
    return sharded.drop(cell_col, sort_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`shuffle_into_shards` as Parquet partitioned by shard, each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
