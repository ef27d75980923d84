"""Base classes for streaming jobs, covering checkpointing, persisted tables and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from mirrorline.execution import is_local, materialize, get_min_partitions
from mirrorline.sources.batch_table import BatchTable
from mirrorline.sources.folders import Folder, list_files

# Late rows are never dropped, so state is unbounded and must be kept off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in the block, without overriding session settings."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, so Spark's default would open 200 state stores on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(get_min_partitions(spark))
    missing_configs = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_configs.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_configs:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that stores its offsets, state and results in one ``checkpoint`` directory.

    A job restarted from the same checkpoint resumes where it stopped. Results are stored by
    batch ID, so replaying a batch is idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self.spark = spark
        self.checkpoint = Folder.at(checkpoint).uri

    def table(
        self, name: str, schema: str, keys: Sequence[str] = (), **options: str
    ) -> BatchTable:
        """Return a table stored under the job's checkpoint directory."""
        return BatchTable(
            self.spark, f"{self.checkpoint}/tables/{name}", schema, keys, **options
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of :meth:`transform` output. The batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the job, triggering every ``interval`` until stopped, or once over available data if omitted."""
        return self._start(self.transform(stream_df), self.store_batch, interval)

    def _start(
        self, stream_df: DataFrame, batch_handler: Callable, interval: str | None
    ) -> StreamingQuery:
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _apply_state_defaults(stream_df.sparkSession):
            return (
                stream_df.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.checkpoint}/progress")
                .trigger(**trigger)
                .foreachBatch(batch_handler)
                .start()
            )

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class InboxJob(StreamJob):
    """A streaming job that can also ingest files ending in ``suffix`` from a directory tree.

    Spark's file sources skip empty files and names that start with ``_`` or ``.``, so a rate source drives
    the query instead and executors list the directory on each trigger. Files are identified by path, size and
    modification time, so a redelivered file is reprocessed. Move files into the directory atomically.
    """

    suffix: str

    @abstractmethod
    def store_files(self, files_df: DataFrame, inbox: str, batch_id: int) -> None:
        """Store one micro-batch of ``path, size, modified_at`` rows. The batch may be replayed after a restart."""

    def follow(
        self, inbox: str, interval: str | None = None, suffix: str | None = None
    ) -> StreamingQuery:
        """Poll ``inbox`` every ``interval`` until stopped, or process the available files once if omitted."""
        suffix = self.suffix if suffix is None else suffix
        file_log = self.table(
            "arrivals", "path string, size bigint, modified_at timestamp_ntz"
        )

        def poll_inbox(_: DataFrame, batch_id: int) -> None:
            files_df = list_files(self.spark, inbox).filter(
                col("path").endswith(suffix)
            )
            if file_log.last_batch() < batch_id:
                files_df = materialize(
                    files_df.join(file_log.read(), files_df.columns, "left_anti")
                )
                if files_df.isEmpty():
                    return
                file_log.add(files_df, batch_id)
            else:
                # On replay, reprocess the batch's original files unless they have since been deleted or replaced.
                files_df = materialize(
                    files_df.join(
                        file_log.read_batch(batch_id), files_df.columns, "left_semi"
                    )
                )
            self.store_files(files_df, inbox, batch_id)

        if not Folder.at(inbox).is_directory():
            raise FileNotFoundError(f"No inbox at {inbox}")
        trigger_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return self._start(trigger_df, poll_inbox, interval)

    def drain_folder(self, inbox: str) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.follow(inbox).awaitTermination()
        return self.result()
