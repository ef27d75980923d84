"""Find near-duplicate pairs and groups with an exact Jaccard self-join on documents' word shingles.

1. Sort each shingle set rarest first, and deduplicate identical sets into a single node.
2. Apply prefix filtering: similar sets share a prefix shingle. Each such shingle is assigned a pivot (the
   ``home`` column), the set with the highest commonness that contains it, and each set is replicated to the
   pivots of its prefix. Every similar pair shares a pivot, and replication stays low because near
   duplicates choose the same ones.
3. Pool small pivot groups into cells, and split large ones into tiles that are joined pairwise, so cell
   size does not grow with the corpus or with the number of duplicates.
4. Run the size-aware heavy-light join from :mod:`mirrorline.llm.size_aware` in each cell.

When computing groups, sets that match their pivot need not be compared with each other, and each cell emits
only a spanning forest. Runtime is then linear in the number of near duplicates of a text.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from mirrorline.execution import union_all
from mirrorline.llm.arrays import unpack_lists
from mirrorline.llm.components import find_connected_components
from mirrorline.llm.frames import (
    filter_by_decisions,
    select_keyed_texts,
    materialize_lookup,
    checkpoint_to_parquet,
)
from mirrorline.llm.shingles import find_shared_shingles
from mirrorline.llm.size_aware import SizeAwareJoin


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose sets of ``n_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    The full text is split into words on spaces and U+0009 to U+000D, and only A to Z are lowercased. A text
    shorter than ``n_words`` words is a single shingle. A null or blank text has no shingles and never matches.
    Each row is a separate document, even if its id is null or duplicated. Other columns are ignored, and
    empty input produces empty output.

    Each task holds ``chunk_bytes`` of text or about twice ``cell_shingles`` shingles. Neither affects the result.
    """

    n_words: int = 5
    threshold: float = 0.75
    id_column: str = "doc_id"
    text_column: str = "text"
    chunk_bytes: int = 8 << 20
    cell_shingles: int = 1 << 17

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, kept, text_hash`` for each row.

        ``component_id`` is the smallest id in the connected component, and is null only if all its ids are.
        Exactly one row per component is ``kept``: the row with that id, or one of them if it is duplicated.
        """
        shingle_sets, nodes = self._sets(docs)
        roots = materialize_lookup(
            find_connected_components(self._join(nodes, spanning=True))
        )
        components = nodes.join(roots, "node", "left").selectExpr(
            "fingerprint", "first", "coalesce(root, node) AS root"
        )
        representatives = materialize_lookup(
            components.groupBy("root").agg(F.min("first").alias("keeper"))
        )
        labels = materialize_lookup(
            components.join(representatives, "root").select("fingerprint", "keeper")
        )
        return shingle_sets.join(labels, "fingerprint", "left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(keeper.doc_id, doc_id) AS component_id",
            "coalesce(keeper.row = row, true) AS kept",
            "text_hash",
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs as ``left_id, right_id, similarity``, and each row's ``doc_id, representative_id``.

        Rows with identical shingle sets appear in the pairs under one representative, the smallest of their ids.
        """
        shingle_sets, nodes = self._sets(docs)
        id_lookup = materialize_lookup(
            nodes.selectExpr("node", "fingerprint", "first.doc_id AS id")
        )
        edges = (
            self._join(nodes, spanning=False)
            .groupBy("a", "b")
            .agg(F.max("similarity").alias("similarity"))
        )
        edges = edges.join(id_lookup.selectExpr("node AS a", "id AS x"), "a")
        edges = edges.join(id_lookup.selectExpr("node AS b", "id AS y"), "b")
        members = shingle_sets.join(id_lookup, "fingerprint", "left").selectExpr(
            "doc_id", "nvl(id, doc_id) AS representative_id"
        )
        return (
            edges.selectExpr(
                "least(x, y) AS left_id", "greatest(x, y) AS right_id", "similarity"
            ),
            members,
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to the one row per component that :meth:`groups` keeps, leaving all columns unchanged."""
        return filter_by_decisions(
            docs, self.groups(docs), self.id_column, self.text_column
        )

    def _sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's shingle set, and one node per distinct set that could have a match."""
        texts = select_keyed_texts(docs, self.id_column, self.text_column)
        shingle_sets = find_shared_shingles(
            texts, self.n_words, self._ratio, self.chunk_bytes
        )
        shingle_sets = checkpoint_to_parquet(
            shingle_sets.withColumn("row", monotonically_increasing_id())
        )
        candidates = shingle_sets.filter("commonness > 0")
        first_row = F.min(
            struct(isnull("doc_id").alias("nameless"), "doc_id", "text_hash", "row")
        ).alias("first")
        representatives = materialize_lookup(
            candidates.groupBy("fingerprint")
            .agg(first_row)
            .select("first", "first.row")
        )
        return shingle_sets, candidates.join(representatives, "row").withColumnRenamed(
            "row", "node"
        )

    def _homes(self, nodes: DataFrame) -> DataFrame:
        """Assign each node to the pivots of its prefix shingles, returning ``home, node, size``."""
        numerator, denominator = self._ratio.as_integer_ratio()
        min_overlap_expr = f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
        # The hash is only a tie-breaker, so all shingles choose the same pivot among sets of equal commonness.
        postings = nodes.selectExpr(
            "node",
            "size",
            "commonness + xxhash64(fingerprint) * 1e-25 AS standing",
            f"explode(slice(shared, 1, size(shared) - {min_overlap_expr} + 1)) AS shingle",
        )
        shingle_stats = postings.groupBy("shingle").agg(
            max_by("node", "standing").alias("home"), count("*").alias("n")
        )
        pivots = checkpoint_to_parquet(shingle_stats.filter("n > 1").drop("n"))
        return checkpoint_to_parquet(
            postings.join(pivots, "shingle").select("home", "node", "size").distinct()
        )

    def _tiles(
        self, members: DataFrame, nodes: DataFrame, spanning: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Split large pivot groups into two-tile cells, and return the cells and the pivot edges of ``settled`` sets.

        A set is ``settled`` if it matches its pivot and only connectivity is needed (``spanning``).
        Two tiles of settled sets are never compared.
        """
        matches_pivot = lit(False)
        if spanning:
            numerator, denominator = self._ratio.as_integer_ratio()
            pivots = nodes.selectExpr(
                "node AS home", "size AS home_size", "shared AS home_shared"
            )
            pivots = checkpoint_to_parquet(
                pivots.join(
                    materialize_lookup(members.select("home").distinct()), "home"
                )
            )
            members = (
                nodes.select("node", "shared")
                .join(materialize_lookup(members), "node")
                .join(pivots, "home")
            )
            overlap = size(array_intersect("shared", "home_shared")).cast("long")
            matches_pivot = (
                overlap * (numerator + denominator)
                >= (col("size") + col("home_size")) * numerator
            )
        members = checkpoint_to_parquet(
            members.select("home", "node", "size", matches_pivot.alias("settled"))
        )

        def count_tiles(condition: Column) -> Column:
            n_shingles = F.sum(when(condition, col("size")).otherwise(0))
            return least(count_if(condition), ceil(n_shingles / self.cell_shingles))

        n_unmatched_tiles = count_tiles(~col("settled"))
        n_matched_tiles = count_tiles(col("settled"))
        tile_counts = members.groupBy("home").agg(
            n_unmatched_tiles.alias("n_open"), n_matched_tiles.alias("n_settled")
        )
        tile_expr = "if(settled, n_open + pmod(xxhash64(node), n_settled), pmod(xxhash64(node), n_open))"
        partners_expr = "sequence(0, n_open + if(settled, 0, n_settled) - 1)"
        members_to_tile = members.join(
            materialize_lookup(tile_counts.filter("n_open > 0")), "home"
        )
        cells = members_to_tile.selectExpr(
            "home",
            "node",
            f"{tile_expr} AS tile",
            f"explode({partners_expr}) AS partner",
        ).selectExpr(
            "node",
            "home",
            "least(tile, partner) AS low",
            "greatest(tile, partner) AS high",
            "tile > partner AS upper",
        )
        return cells, members.filter("settled").selectExpr("home AS a", "node AS b")

    def _join(self, nodes: DataFrame, spanning: bool) -> DataFrame:
        """Return edges ``a, b, similarity``, possibly with duplicates. If ``spanning``, preserve only connectivity."""
        members = self._homes(nodes)
        group_sizes = members.groupBy("home").agg(
            F.sum("size").alias("weight"), count("*").alias("n")
        )
        is_large = (col("weight") > self.cell_shingles) & (col("n") > 2)
        n_large_groups, n_pooled_shingles = group_sizes.agg(
            count_if(is_large), F.sum(when(~is_large, col("weight")))
        ).first()

        cells, edges = [], []
        if n_large_groups:
            large_groups = materialize_lookup(
                group_sizes.filter(is_large).select("home")
            )
            tiled_cells, pivot_edges = self._tiles(
                members.join(large_groups, "home"), nodes, spanning
            )
            members = members.join(large_groups, "home", "left_anti")
            cells = [tiled_cells]
            edges = [pivot_edges]
        pool_expr = f"-1 - pmod(xxhash64(home), {(n_pooled_shingles or 0) // self.cell_shingles + 1})"
        pooled_cells = members.selectExpr(
            "node", f"{pool_expr} AS home", "0L AS low", "0L AS high", "false AS upper"
        ).distinct()

        threshold = self._ratio

        def join_cell(cell: pa.Table) -> pa.Table:
            return _join_cell(cell, threshold, spanning)

        cell_sets = nodes.select("node", "size", "shared").join(
            materialize_lookup(union_all([pooled_cells, *cells])), "node"
        )
        cell_edges = cell_sets.groupBy("home", "low", "high").applyInArrow(
            join_cell, "a long, b long, similarity double"
        )
        return union_all([cell_edges, *edges])


def _join_cell(cell: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Return the similarity edges within a pool or a single tile, or between two tiles."""
    cell = cell.sort_by("node")
    nodes = cell["node"].to_numpy()
    in_upper_tile = cell["upper"].to_numpy()
    is_cross_tile = cell["low"][0] != cell["high"][0]
    join = SizeAwareJoin(
        *unpack_lists(cell["shared"]), cell["size"].to_numpy(), threshold
    )

    labels = nodes.copy()
    edges = [(nodes[:0], nodes[:0], np.zeros(0))]
    for probe, candidates in join.candidates(join.cheapest_boundary()):
        candidates = (
            candidates[in_upper_tile[candidates] != in_upper_tile[probe]]
            if is_cross_tile
            else candidates
        )
        matches, similarities = join.similar(
            probe, candidates[labels[candidates] != labels[probe]]
        )
        if not spanning:
            edges.append(
                (
                    nodes[np.minimum(matches, probe)],
                    nodes[np.maximum(matches, probe)],
                    similarities,
                )
            )
        elif len(matches):
            merged_labels = np.append(labels[matches], labels[probe])
            labels[np.isin(labels, merged_labels, kind="sort")] = merged_labels.min()
    is_relabelled = labels != nodes
    edges.append(
        (
            labels[is_relabelled],
            nodes[is_relabelled],
            np.full(is_relabelled.sum(), np.nan),
        )
    )
    return pa.table(
        [np.concatenate(column) for column in zip(*edges)], ["a", "b", "similarity"]
    )
