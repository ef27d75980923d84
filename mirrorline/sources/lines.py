"""Convert between URL rows and manifest bytes, in blocks of lines."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from mirrorline.execution import prevent_auto_broadcast
from mirrorline.functions.text import WHITESPACE

# Spark keeps up to 128 collected groups on a task's heap before it spills, so blocks are kept small.
_BLOCK_BITS = 12

# Sorted ``runs`` overlap only if line numbers are duplicated. In that case they are expanded and sorted by line.
_RUNS_OVERLAP = """
    array_contains(transform(runs, (run, index) -> get(runs, index + 1).line_no - run.line_no < run.n_lines), true)
"""
_EXPAND_RUNS = """
    sort_array(flatten(transform(runs, run -> transform(
        if(run.n_lines > 1, split(run.url, chr(10)), array(run.url)),
        (url, index) -> named_struct('line_no', run.line_no + index, 'url', url)
    ))))
"""


def _merge_batch_runs(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    line_numbers = batch["line_no"]
    urls = batch["url"]
    group_columns = [
        *(batch[key] for key in keys),
        pc.shift_right(line_numbers, _BLOCK_BITS),
    ]
    # URLs that are null or contain a line feed are not merged, so that every run can be split back into rows.
    is_mergeable = pc.invert(pc.match_substring_regex(urls, "\n"))
    conditions = [pc.equal(column[1:], column[:-1]) for column in group_columns]
    conditions += [
        pc.equal(line_numbers[1:], pc.add(line_numbers[:-1], 1)),
        is_mergeable[1:],
        is_mergeable[:-1],
    ]
    continues_run = (
        reduce(pc.and_, conditions).fill_null(False).to_numpy(zero_copy_only=False)
    )
    offsets = np.flatnonzero(np.concatenate(([True], ~continues_run, [True])))
    merged_urls = pc.binary_join(
        pa.ListArray.from_arrays(offsets, urls), pa.scalar("\n", urls.type)
    )
    runs = batch.select([*keys, "line_no"]).take(offsets[:-1])
    return runs.append_column("url", merged_urls).append_column(
        "n_lines", pa.array(np.diff(offsets), pa.int32())
    )


def merge_consecutive_lines(urls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent rows with consecutive line numbers into runs, for :func:`build_text_blocks` after a shuffle.

    A run's ``url`` contains ``n_lines`` lines starting at ``line_no``, all with the same key and block.
    Batches are merged one at a time, whereas a partial aggregation would sort the task's entire input.
    """

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_merge_batch_runs(batch, keys) for batch in batches if len(batch))

    lines = urls.select(*keys, "line_no", "url")
    return lines.mapInArrow(
        merge_runs, lines.schema.toNullable().add("n_lines", "integer")
    )


def build_text_blocks(urls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate ``line_no, url`` rows into newline-terminated UTF-8 ``text``, one row per key and ``block``.

    Line numbers are unique within a key, so a block contains at most 4,096 lines regardless of text length.
    Also accepts the output of :func:`merge_consecutive_lines`.
    """
    fields, urls_expr = "line_no, url", "runs.url"
    if "n_lines" in urls.columns:
        fields = "line_no, url, n_lines"
        urls_expr = f"if({_RUNS_OVERLAP}, {_EXPAND_RUNS}.url, runs.url)"
    return (
        urls.groupBy(*keys, shiftright("line_no", _BLOCK_BITS).alias("block"))
        .agg(expr(f"sort_array(collect_list(struct({fields}))) AS runs"))
        .selectExpr(
            *keys,
            "block",
            f"binary(array_join({urls_expr}, chr(10)) || chr(10)) AS text",
        )
    )


def split_urls(text: bytes, split_on_cr: bool = True) -> pa.Array:
    """Split text into trimmed, non-blank lines, preserving duplicates and any byte order mark.

    Splits on line feeds, and also on carriage returns if ``split_on_cr`` is set.
    """
    decoded = (text.replace(b"\r", b"\n") if split_on_cr else text).decode(
        errors="replace"
    )
    lines = pc.utf8_trim(pc.split_pattern(pa.array([decoded]), "\n").values, WHITESPACE)
    return lines.filter(pc.binary_length(lines).cast(pa.bool_()))


def count_urls(chunks: Iterable[bytes]) -> dict:
    """Return ``n_urls`` for an arbitrary manifest. Chunks must end on line boundaries."""
    return {"n_urls": sum(len(split_urls(chunk)) for chunk in chunks)}


def compute_manifest_stats(chunks: Iterable[bytes]) -> dict:
    """Compute ``n_urls`` and the MD5 ``digest`` of a manifest written by this library (one line feed per URL)."""
    digest, n_urls = hashlib.md5(), 0
    for chunk in chunks:
        digest.update(chunk)
        n_urls += chunk.count(b"\n")
    return {"n_urls": n_urls, "digest": digest.hexdigest()}


def explode_urls(blocks: DataFrame) -> DataFrame:
    """Explode each block's ``urls`` into ``url_no, url`` rows, numbered from ``n_before + 1``."""
    passthrough_columns = blocks.drop("n_before", "urls").columns
    exploded_df = blocks.selectExpr(
        *passthrough_columns, "n_before", "posexplode(urls) AS (index, url)"
    )
    return prevent_auto_broadcast(
        exploded_df.selectExpr(
            *passthrough_columns, "n_before + index + 1 AS url_no", "url"
        )
    )
