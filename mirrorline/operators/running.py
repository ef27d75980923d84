"""Running totals, numbering and exact ranks for groups of any size.

A window over a group sorts the whole group in one task. Here each group is cut into blocks along
its order. Windows run inside a block, and a second window over one row per block supplies what the
earlier blocks carry in. The join and the inner window share one shuffle.

Group keys must not be null. The input is read twice, so materialize it if it is costly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

_BLOCK_BITS = 16
BLOCK_ROWS = 1 << _BLOCK_BITS
_HASH_BLOCK_BITS = 14


def block_id(number: Column | str) -> Column:
    """Block of an integer: each block spans 65,536 consecutive values."""
    return shiftright(number, _BLOCK_BITS)


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    **weights: Column | str,
) -> DataFrame:
    """For each named weight add ``<name>_before``, its sum over the group's earlier rows, and ``<name>_total``.

    Rows are ordered by ``block``, then by ``order``. A null weight counts as 0. Groups that are known to
    have at most ``BLOCK_ROWS`` rows need no ``block``, and are then read once.
    """
    group = Window.partitionBy(*keys)

    def total(weight: Column | str, window: WindowSpec) -> Column:
        return coalesce(F.sum(weight).over(window), lit(0))

    if block is None:
        windows = {"before": _preceding_rows_window(keys, order), "total": group}
        return rows.withColumns(
            {
                f"{n}_{kind}": total(weights[n], windows[kind])
                for n in weights
                for kind in windows
            }
        )

    blocked = rows.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    earlier_blocks = _preceding_rows_window(keys, ["_block"])
    earlier_rows = _preceding_rows_window(block_keys, order)
    carried = (
        blocked.groupBy(*block_keys)
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(
            *block_keys,
            *(total(name, earlier_blocks).alias(f"{name}_before") for name in weights),
            *(total(name, group).alias(f"{name}_total") for name in weights),
        )
    )
    before = {
        f"{name}_before": col(f"{name}_before") + total(weights[name], earlier_rows)
        for name in weights
    }
    return blocked.join(carried, block_keys).withColumns(before).drop("_block")


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column,
) -> DataFrame:
    """Add ``max_before``, the greatest non-null ``value`` among a group's earlier rows."""
    blocked = rows.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    carried = (
        blocked.groupBy(*block_keys)
        .agg(F.max(value).alias("_max"))
        .select(
            *block_keys,
            F.max("_max")
            .over(_preceding_rows_window(keys, ["_block"]))
            .alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    max_before = greatest(
        "_carried", F.max(value).over(_preceding_rows_window(block_keys, order))
    )
    return (
        blocked.join(carried, block_keys, "left")
        .withColumn("max_before", max_before)
        .drop("_block", "_carried")
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], position: str, name: str
) -> DataFrame:
    """Count each group's rows from 1 as ``name``, by a ``position`` that is unique but has gaps."""
    counted = with_running_totals(rows, keys, [position], block_id(position), n=lit(1))
    return counted.selectExpr(*rows.columns, f"n_before + 1 AS {name}")


def number_rows_by_hash(
    rows: DataFrame, keys: Sequence[str], unique: str, **weights: Column
) -> DataFrame:
    """Number each group's rows from 1 as ``line_no``, in the order of a hash of their ``unique`` column.

    That order is the same in every run and makes blocks of equal size. ``weights`` get running totals.
    """
    # Even a single group is keyed by a column: a constant key would be planned as a single partition.
    keyed = rows.withColumn("_all", isnull(unique))
    block = shiftright(xxhash64(unique), 64 - _HASH_BLOCK_BITS)
    placed = with_running_totals(
        keyed, ["_all", *keys], [unique], block, lines=lit(1), **weights
    )
    return placed.withColumn("line_no", expr("lines_before + 1")).drop(
        "_all", "lines_before", "lines_total"
    )


def compute_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Exact values at given ranks of an integer column, with one row and ``n_values`` per group.

    ``ranks`` maps each output column to a function from the group's size to a rank, counted from 1
    in ascending order. Equal values are counted before anything is sorted.
    """
    histogram = rows.groupBy(*keys, value).count()
    ranked = with_running_totals(histogram, keys, [value], block_id(value), n="count")
    n_before = col("n_before")
    n_total = col("n_total")
    picks = [
        F.max(when(n_before < rank(n_total), col(value))).alias(name)
        for name, rank in ranks.items()
    ]
    return ranked.groupBy(*keys).agg(F.sum("count").alias("n_values"), *picks)
