"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from mirrorline.llm.frames import materialize_lookup, checkpoint_to_parquet


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, points)")
    return (
        endpoints.groupBy("end")
        .agg(expr("max(points) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return materialize_lookup(
        edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))
    )


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``a, b`` between numeric IDs, return ``node, root`` for all but each component's smallest node.

    The iteration count grows logarithmically with component size. Neighbours are only aggregated, never collected.
    """
    edges = checkpoint_to_parquet(
        pairs.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(edges):
        large_star_edges = edges.join(
            _get_min_neighbours(edges, "root"), "root", "left"
        )
        large_star_edges = large_star_edges.selectExpr(
            "node", "coalesce(lowest, root) AS root"
        )
        joined = large_star_edges.join(
            _get_min_neighbours(large_star_edges, "node"), "node"
        )
        edges = checkpoint_to_parquet(
            joined.selectExpr(
                "if(root = lowest, node, root) AS node", "lowest AS root"
            ).distinct()
        )
    return edges
