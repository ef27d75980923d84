"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., "Extendible hashing").

Each text is keyed by a prefix of its SHA-256 digest. The directory maps a key's leading bits to a bucket,
whose distinct texts are stored in one page file. Before a batch is inserted, buckets that would overflow are
split, doubling the directory if their local depth equals the global depth. One task per bucket then looks up
the batch in the page. Hash collisions are resolved by chaining, and only byte-identical texts are duplicates.

Pages are copy-on-write, and a batch is committed only when its directory is published, so retried or lost
tasks cannot corrupt the index. Superseded pages are retained, which preserves every earlier version.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
)

from mirrorline.llm.frames import (
    repartition_by_group,
    filter_by_decisions,
    select_keyed_texts,
    scratch_folder,
    checkpoint_to_parquet,
)
from mirrorline.llm.texts import as_objects
from mirrorline.sources.folders import Folder, Staging

KEY_BITS = 62
# Cap the directory at 4 million slots because it is broadcast. At this depth, buckets grow instead of splitting.
MAX_DEPTH = 22

_NO_PAGE = 0
_RECORD_BYTES = 200
_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")

_PAGE_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "text": pa.large_binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
)
_ENTRY_SCHEMA = "key long, text binary, n_bytes long, text_sha256 string, doc_ids array<long>, text_hashes array<long>"
_INSERT_RESULT_SCHEMA = "entry long, keep_id long, group_size long, has_keeper boolean, bucket long, page long, page_bytes long"


def normalize_whitespace(text: bytes) -> bytes:
    """Collapse each run of ASCII whitespace (space and U+0009 to U+000D) into a single space."""
    translated = text.translate(_WHITESPACE_TO_SPACES)
    return re.sub(b"  +", b" ", translated) if b"  " in translated else translated


def _id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def _slot(depth: int) -> Column:
    return shiftright("key", KEY_BITS - depth).alias("slot")


class Directory(NamedTuple):
    """Hash directory. Each slot stores its bucket's local depth, page ID and an equal share of its size in bytes."""

    local_depth: np.ndarray
    page: np.ndarray
    n_bytes: np.ndarray

    @property
    def depth(self) -> int:
        """The global depth: the number of key bits used to select a slot."""
        return len(self.page).bit_length() - 1

    @property
    def width(self) -> np.ndarray:
        """For each slot, the number of slots that share its bucket."""
        return 1 << (self.depth - self.local_depth)

    @property
    def bucket(self) -> np.ndarray:
        """For each slot, its bucket ID (the index of the bucket's first slot)."""
        return np.arange(len(self.page)) // self.width * self.width

    def doubled(self) -> Directory:
        """Return a directory with the same buckets and twice as many slots."""
        return Directory(
            self.local_depth.repeat(2), self.page.repeat(2), self.n_bytes.repeat(2) / 2
        )

    def with_room_for(self, incoming_bytes: np.ndarray, capacity: int) -> Directory:
        """Split buckets until each can hold its share of ``incoming_bytes``, given per slot of a deeper directory.

        After a split, both buckets read their own key range from the old page until they write a new one.
        """
        directory = self
        max_depth = len(incoming_bytes).bit_length() - 1
        while True:
            slot_bytes = directory.n_bytes + incoming_bytes.reshape(
                len(directory.page), -1
            ).sum(axis=1)
            needs_split = (
                np.bincount(directory.bucket, slot_bytes)[directory.bucket] > capacity
            ) & (directory.local_depth < max_depth)
            if not needs_split.any():
                return directory
            if directory.local_depth[needs_split].max() == directory.depth:
                directory = directory.doubled()
                needs_split = needs_split.repeat(2)
            directory = directory._replace(
                local_depth=directory.local_depth + needs_split
            )

    def with_pages(
        self, bucket_ids: np.ndarray, page_ids: np.ndarray, page_bytes: np.ndarray
    ) -> Directory:
        """Return a directory in which the given buckets point to their new pages."""
        page = self.page.copy()
        n_bytes = self.n_bytes.copy()
        page[bucket_ids], n_bytes[bucket_ids] = (
            page_ids,
            page_bytes / self.width[bucket_ids],
        )
        return self._replace(page=page[self.bucket], n_bytes=n_bytes[self.bucket])


class _Bucket:
    """In-memory hash table of the distinct texts in one key range, local to the task that processes it."""

    def __init__(self, page: pa.Table) -> None:
        self.keys, self.texts, self.keep_ids, self.group_sizes = (
            page.to_pydict().values()
        )
        self.keeper_entries: list[int | None] = [None] * len(page)
        self._chains = defaultdict(list)
        for record_idx, key in enumerate(self.keys):
            self._chains[key].append(record_idx)

    def insert(
        self, entry_id: int, key: int, text: bytes, first_id: int | None, n_rows: int
    ) -> int:
        """Upsert the record for ``text``, add ``n_rows`` to its group size and return its index."""
        record_idx = next(
            (idx for idx in self._chains[key] if self.texts[idx] == text),
            len(self.keys),
        )
        if record_idx == len(self.keys):
            self._chains[key].append(record_idx)
            self.keys.append(key)
            self.texts.append(text)
            self.keep_ids.append(first_id)
            self.group_sizes.append(0)
            self.keeper_entries.append(entry_id)
        self.group_sizes[record_idx] += n_rows
        kept_entry = self.keeper_entries[record_idx]
        if kept_entry is not None and (_id_sort_key(first_id), entry_id) < (
            _id_sort_key(self.keep_ids[record_idx]),
            kept_entry,
        ):
            self.keep_ids[record_idx], self.keeper_entries[record_idx] = (
                first_id,
                entry_id,
            )
        return record_idx

    def page(self) -> pa.Table:
        """Return the bucket's persisted columns as an Arrow table."""
        return pa.table(
            [self.keys, self.texts, self.keep_ids, self.group_sizes],
            schema=_PAGE_SCHEMA,
        )


@dataclass(frozen=True)
class TextIndex:
    """Persistent index of the distinct texts in all inserted batches, stored in a folder shared by all executors.

    A task holds about ``bucket_bytes`` of text in memory. Keys use ``hash_bits`` bits of the digest; fewer
    bits cause more collisions but do not change the results. Concurrent inserts are not supported.
    """

    location: str
    bucket_bytes: int = 32 << 20
    hash_bits: int = KEY_BITS

    def _version(self) -> int:
        folder = Folder.at(self.location)
        return (
            sum(1 for _ in folder.children("directories"))
            if folder.exists("directories")
            else 0
        )

    def directory(self) -> Directory:
        """Load the latest committed directory, or return an empty one for a new index."""
        if not (version := self._version()):
            return Directory(np.zeros(1, np.int64), np.full(1, _NO_PAGE), np.zeros(1))
        with Folder.at(self.location).open(f"directories/{version}.parquet") as file:
            return Directory(
                *(column.to_numpy() for column in pq.ParquetFile(file).read().columns)
            )

    def insert(
        self, docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Insert a batch and return ``doc_id, keep_id, group_size, kept, text_sha256, text_hash`` for each row.

        Texts are compared byte for byte after :func:`normalize_whitespace`, with null treated as empty.
        An already indexed text retains its canonical row from the earlier batch. For each new text, exactly
        one row is marked ``kept``, even among identical rows: the one with the smallest ID, nulls last.
        ``group_size`` is cumulative across batches. Texts are never truncated, other columns are ignored,
        and empty input produces empty output.
        """
        entries_df = select_keyed_texts(docs_df, id_column, text_column).mapInArrow(
            self._collapse, _ENTRY_SCHEMA
        )
        with scratch_folder(docs_df.sparkSession) as scratch_dir:
            entries_df = checkpoint_to_parquet(
                entries_df.withColumn("entry", monotonically_increasing_id()),
                f"{scratch_dir}/entries",
            )
            directory = self.directory()
            directory = directory.with_room_for(
                self._incoming_bytes(entries_df, directory), self.bucket_bytes
            )
            results_df = self._run_owners(entries_df, directory)
            decisions_df = checkpoint_to_parquet(
                _build_dedup_decisions(entries_df, results_df)
            )
        written_pages = (
            results_df.select("bucket", "page", "page_bytes").distinct().toArrow()
        )
        self._publish(
            directory.with_pages(
                *(column.to_numpy() for column in written_pages.columns)
            )
        )
        return decisions_df

    def _collapse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate each Arrow batch to one entry per distinct text, limiting skew from frequent duplicates."""
        for batch in batches:
            rows_by_text = defaultdict(list)
            rows = zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist())
            for text, row in zip(batch["text"].cast(pa.binary()), rows):
                rows_by_text[normalize_whitespace(text.as_py())].append(row)
            digests = [hashlib.sha256(text).hexdigest() for text in rows_by_text]
            keys = [
                int(digest, 16) >> (256 - self.hash_bits) << (KEY_BITS - self.hash_bits)
                for digest in digests
            ]
            groups = [
                sorted(group, key=lambda row: (_id_sort_key(row[0]), row[1]))
                for group in rows_by_text.values()
            ]
            yield pa.record_batch(
                {
                    "key": pa.array(keys, pa.int64()),
                    "text": pa.array(list(rows_by_text), pa.binary()),
                    "n_bytes": pa.array(
                        [len(text) + _RECORD_BYTES for text in rows_by_text], pa.int64()
                    ),
                    "text_sha256": pa.array(digests, pa.string()),
                    "doc_ids": pa.array(
                        [[row[0] for row in group] for group in groups],
                        pa.list_(pa.int64()),
                    ),
                    "text_hashes": pa.array(
                        [[row[1] for row in group] for group in groups],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    def _incoming_bytes(
        self, entries_df: DataFrame, directory: Directory
    ) -> np.ndarray:
        """Estimate the batch's bytes per slot, at a depth slightly greater than uniform buckets would need."""
        total_bytes = (
            entries_df.agg(F.sum("n_bytes")).first()[0] or 0
        ) + directory.n_bytes.sum()
        depth = min(
            max(
                int(total_bytes // self.bucket_bytes).bit_length() + 2, directory.depth
            ),
            MAX_DEPTH,
        )
        slot_bytes = (
            entries_df.select("key", "n_bytes")
            .distinct()
            .groupBy(_slot(depth))
            .sum("n_bytes")
            .toArrow()
        )
        return np.bincount(
            slot_bytes[0].to_numpy(), slot_bytes[1].to_numpy(), minlength=1 << depth
        )

    def _run_owners(self, entries_df: DataFrame, directory: Directory) -> DataFrame:
        """Partition the entries by bucket, upsert them into each bucket and checkpoint the per-entry results."""
        folder = Folder.at(self.location)
        slot_shift = KEY_BITS - directory.depth
        folder.make_directory("pages")

        def upsert_bucket(
            group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            _, first_slot, width, old_page = (value.as_py() for value in group_key)
            bucket = _Bucket(
                _read_page(
                    folder,
                    old_page,
                    first_slot << slot_shift,
                    (first_slot + width) << slot_shift,
                )
            )
            entry_ids, record_indices = array("q"), array("q")
            for batch in batches:
                ids, keys, first_ids, row_counts = (
                    batch.select(["entry", "key", "first_id", "n_rows"])
                    .to_pydict()
                    .values()
                )
                entry_ids.extend(ids)
                record_indices.extend(
                    map(
                        bucket.insert,
                        ids,
                        keys,
                        as_objects(batch["text"]),
                        first_ids,
                        row_counts,
                    )
                )
            page = bucket.page()
            entry_ids = np.asarray(entry_ids)
            record_indices = np.asarray(record_indices)
            kept_entries = np.array(
                [
                    -1 if entry_id is None else entry_id
                    for entry_id in bucket.keeper_entries
                ]
            )
            results = {
                "entry": entry_ids,
                "keep_id": page["keep_id"].take(record_indices),
                "group_size": page["group_size"].take(record_indices),
                "has_keeper": kept_entries[record_indices] == entry_ids,
                "bucket": np.full(len(record_indices), first_slot),
                "page": np.full(len(record_indices), _write_page(folder, page)),
                "page_bytes": np.full(
                    len(record_indices),
                    sum(map(len, bucket.texts)) + _RECORD_BYTES * len(page),
                ),
            }
            yield from pa.table(results).to_batches()

        bucket_ids, group_ids = np.unique(directory.bucket, return_inverse=True)
        group_columns = {
            "owner": np.int32(group_ids),
            "bucket": directory.bucket,
            "width": directory.width,
            "page": directory.page,
        }
        slots_df = entries_df.sparkSession.createDataFrame(
            pa.table({"slot": np.arange(len(group_ids)), **group_columns})
        )
        first_id = col("doc_ids")[0].alias("first_id")
        n_rows = size("doc_ids").alias("n_rows")
        routed_df = entries_df.select(
            "entry", "key", "text", first_id, n_rows, _slot(directory.depth)
        )
        routed_df = repartition_by_group(
            routed_df.join(broadcast(slots_df), "slot"),
            "owner",
            len(bucket_ids),
            self.bucket_bytes,
        )
        return checkpoint_to_parquet(
            routed_df.groupBy(*group_columns).applyInArrow(
                upsert_bucket, _INSERT_RESULT_SCHEMA
            )
        )

    def _publish(self, directory: Directory) -> None:
        path = f"directories/{self._version() + 1}.parquet"
        with Staging(Folder.at(self.location)) as staging, staging.write_whole(
            path
        ) as file:
            pq.write_table(pa.table(directory._asdict()), file)


def _build_dedup_decisions(entries_df: DataFrame, results_df: DataFrame) -> DataFrame:
    exploded_df = entries_df.select(
        "entry", "text_sha256", posexplode(arrays_zip("doc_ids", "text_hashes"))
    )
    return exploded_df.join(results_df, "entry").selectExpr(
        "col.doc_ids AS doc_id",
        "keep_id",
        "group_size",
        "has_keeper AND pos = 0 AS kept",
        "text_sha256",
        "col.text_hashes AS text_hash",
    )


def _read_page(folder: Folder, page: int, start_key: int, end_key: int) -> pa.Table:
    if page == _NO_PAGE:
        return _PAGE_SCHEMA.empty_table()
    with folder.open(f"pages/{page:x}.parquet") as file:
        records = pq.ParquetFile(file).read(use_threads=False)
    keys = records["key"].to_numpy()
    return records.filter((start_key <= keys) & (keys < end_key))


def _write_page(folder: Folder, records: pa.Table) -> int:
    page_id = secrets.randbits(62) + 1
    with folder.create(f"pages/{page_id:x}.parquet") as file:
        pq.write_table(
            records,
            file,
            compression="zstd",
            use_dictionary=False,
            write_statistics=False,
        )
    return page_id


def find_copies(
    docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Find exact duplicates using a temporary index. See :meth:`TextIndex.insert` for the output columns."""
    with scratch_folder(docs_df.sparkSession) as scratch_dir:
        return TextIndex(scratch_dir).insert(docs_df, id_column, text_column)


def deduplicate_texts(
    docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return one row per distinct text, as selected by :func:`find_copies`, with all columns unchanged."""
    return filter_by_decisions(
        docs_df, find_copies(docs_df, id_column, text_column), id_column, text_column
    )
