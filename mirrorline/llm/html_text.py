"""Extract the main text of web pages by classifying their nodes with gradient-boosted trees.

The model predicts the log-odds that each node contains main text. Independent predictions could keep a
paragraph but drop its enclosing comment section. Decoding finds the most likely labelling of the whole tree
under two constraints: a selected node requires its parent, and a selected element requires at least one child.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from mirrorline.llm.arrays import pack_bytes, unpack_bytes
from mirrorline.llm.boosting import BoostedTrees, fit_trees
from mirrorline.llm.frames import annotate, to_valid_utf8
from mirrorline.llm.html_layouts import generate_synthetic_pages
from mirrorline.llm.html_nodes import HtmlNodes
from mirrorline.llm.texts import as_objects, iter_chunks

BLOCK_SEPARATOR = "\n\n"

# Keep chunks small: a node's features use many times more memory than its markup.
_HTML_CHUNK_BYTES = 1 << 19


def _build_labelled_nodes(
    pages: Iterable[str], main_texts: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return node features and labels. A node is positive if it contains a block of its page's main text."""
    nodes = HtmlNodes(pages)
    target_blocks = [set(text.split(BLOCK_SEPARATOR)) - {""} for text in main_texts]
    return (
        nodes.features(),
        nodes.below(
            [
                text in target_blocks[page]
                for text, page in zip(nodes.texts, nodes.pages)
            ]
        )
        > 0,
    )


def fit_extractor(
    pages: DataFrame,
    html_column: str = "html",
    text_column: str = "text",
    max_nodes: int = 100_000,
) -> BoostedTrees:
    """Train an extractor on pages labelled with their main text, sampling at most ``max_nodes`` nodes.

    Rows with a null in either column are dropped. Raises ``ValueError`` if no rows remain.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunks(batch[0], _HTML_CHUNK_BYTES)
        ):
            features, labels = _build_labelled_nodes(
                *map(as_objects, sub_batch.columns)
            )
            packed_features = pack_bytes(
                features.T.ravel(), np.arange(len(labels) + 1) * len(features)
            )
            yield pa.record_batch({"features": packed_features, "label": labels})

    labelled_pages = pages.dropna(subset=[html_column, text_column])
    labelled_pages = labelled_pages.select(
        to_valid_utf8(html_column).alias("html"),
        to_valid_utf8(text_column).alias("text"),
    )
    nodes = labelled_pages.mapInArrow(
        featurize_batches, "features binary, label boolean"
    )
    sample = nodes.orderBy(xxhash64("features")).limit(max_nodes).toArrow()
    if not len(sample):
        raise ValueError("There is no page to learn from.")
    features = (
        unpack_bytes(sample["features"])[0]
        .view(np.float32)
        .reshape(len(sample), -1)
        .T.copy()
    )
    return fit_trees(features, sample["label"].to_numpy())


@cache
def general_extractor(n_pages: int = 1200) -> BoostedTrees:
    """Return a site-agnostic model, trained in a few seconds on synthetic layouts."""
    return fit_trees(*_build_labelled_nodes(*zip(*generate_synthetic_pages(n_pages))))


def decode_tree(
    parents: np.ndarray, is_text: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return the node mask that maximizes total log-odds under the tree constraints. Parents must precede their children."""
    parent_ids = parents.tolist()
    scores = log_odds.tolist()
    # The children's contribution: the sum of their positive scores, or the highest score if none is positive.
    child_scores = np.where(is_text, 0, -math.inf).tolist()
    best_child = [-1] * len(scores)
    for node in reversed(range(len(scores))):
        subtree_score = scores[node] = scores[node] + child_scores[node]
        parent = parent_ids[node]
        if parent == node:
            continue
        if subtree_score > 0 and child_scores[parent] > 0:
            child_scores[parent] += subtree_score
        elif subtree_score >= child_scores[parent]:
            child_scores[parent], best_child[parent] = subtree_score, node

    is_selected = [False] * len(scores)
    for node, parent in enumerate(parent_ids):
        is_selected[node] = (parent == node or is_selected[parent]) and (
            scores[node] > 0 or best_child[parent] == node
        )
    return np.array(is_selected, bool)


def extract_main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page in a batch."""
    nodes = HtmlNodes(pages)
    blocks_by_page = [[] for _ in pages]
    is_text = np.fromiter(map(bool, nodes.texts), bool)
    selected_nodes = np.flatnonzero(
        is_text & decode_tree(nodes.parents, is_text, model.log_odds(nodes.features()))
    )
    for node, page in zip(
        selected_nodes.tolist(), nodes.pages[selected_nodes].tolist()
    ):
        blocks_by_page[page].append(nodes.texts[node])
    return [BLOCK_SEPARATOR.join(blocks) for blocks in blocks_by_page]


def extract_text(
    pages: DataFrame, model: BoostedTrees | None = None, html_column: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with each page's article blocks, in order and separated by blank lines.

    Character references are decoded, and whitespace in each block is collapsed and trimmed. One ``<br>``
    becomes a space, and two end a block. Pages are parsed in full, however long, deeply nested or malformed.
    A null or empty page, or one without an article, yields an empty string. Nodes with zero log-odds are excluded.
    Rows are processed independently, so duplicate rows and all other columns are preserved.
    """
    extractor = model or general_extractor()

    def extract_batch(html: pa.Array) -> list[list[str]]:
        text_chunks = (
            extract_main_texts(as_objects(html[chunk]), extractor)
            for chunk in iter_chunks(html, _HTML_CHUNK_BYTES)
        )
        return [[text for texts in text_chunks for text in texts]]

    return annotate(pages, html_column, lambda: extract_batch, "text string")
