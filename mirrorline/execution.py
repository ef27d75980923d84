"""Utilities for materializing intermediate results and running Python tasks over partitions."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000
_BATCH_BYTES = 8 << 20
_FILES_PER_TASK = 5_000
_BYTES_PER_TASK = 128 << 20


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def _create_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="mirrorline-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder until Python exits. A cluster must name
    one, because whatever is kept there has to outlive any single machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or _create_temp_dir())
    return sc.getCheckpointDir()


def new_storage_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Prefer this to :func:`materialize` for the lookup side of a join.

    This gives Spark the actual size before it scans the other side. It broadcasts the table only if the
    size is below ``spark.sql.autoBroadcastJoinThreshold``. Otherwise it plans a plain shuffle join, where
    adaptive query execution (AQE) can split skewed keys, which it cannot do in a join directly over an aggregation.
    """
    path = new_storage_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prevent_auto_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from broadcasting ``df`` before its actual size is known.

    Spark estimates output size from input size, so it underestimates data read from a short list of
    large files. A union with an empty relation that has no statistics invalidates that estimate.
    """
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))


def get_min_partitions(spark: SparkSession) -> int:
    """Return the minimum partition count: the greater of default parallelism and shuffle partitions.

    Spark's default shuffle partition count applies only on a cluster, where the core count may be temporarily low.
    """
    conf_key = "spark.sql.shuffle.partitions"
    n_partitions = (
        spark.conf.get(conf_key, "1") if is_local(spark) else spark.conf.get(conf_key)
    )
    return max(spark.sparkContext.defaultParallelism, int(n_partitions))


def repartition_by_workload(
    df: DataFrame, *keys: str, n_files: int = 0, n_bytes: int = 0
) -> DataFrame:
    """Repartition by ``keys`` for an I/O-bound stage that opens ``n_files`` and reads ``n_bytes``.

    AQE sizes partitions by shuffle bytes and would coalesce such a stage into a single task. Keys are
    hashed first so Spark cannot reuse an earlier, AQE-coalesced shuffle on the same keys.
    """
    n_partitions = max(
        get_min_partitions(df.sparkSession),
        n_files // _FILES_PER_TASK,
        n_bytes // _BYTES_PER_TASK,
    )
    return df.repartition(n_partitions, xxhash64(*keys))


def get_file_stats(files: DataFrame) -> dict[str, int]:
    """Return ``n_files`` and ``n_bytes`` for :func:`repartition_by_workload` from materialized rows with a ``size``."""
    return (
        files.selectExpr("count(*) AS n_files", "coalesce(sum(size), 0) AS n_bytes")
        .first()
        .asDict()
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame. Unlike ``createDataFrame``, this needs no Python tasks to read."""
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _payload_size(value: object) -> int:
    if isinstance(value, (str, bytes)):
        return len(value)
    return value.nbytes if isinstance(value, pa.Array) else 0


def _to_record_batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    def build_column(field: pa.Field) -> pa.Array:
        values = [row.get(field.name) for row in rows]
        if not pa.types.is_list(field.type):
            return pa.array(values, field.type)
        return pa.ListArray.from_arrays(
            [0, *accumulate(map(len, values))], pa.concat_arrays(values), field.type
        )

    return pa.record_batch(list(map(build_column, schema)), schema=schema)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``. Intended for per-row file or network I/O.

    Rows are transferred in Arrow batches. Output is flushed by byte size as well as row count, so ``func``
    can yield any number of large values. List values must be Arrow arrays, and omitted columns are null.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            n_bytes += sum(map(_payload_size, result.values()))
            if len(buffer) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield _to_record_batch(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield _to_record_batch(buffer, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def foreach_partition(df: DataFrame, func: Callable[[Iterator[dict]], None]) -> None:
    """Run ``func`` on each partition for its side effects, which must be idempotent."""

    def process_partition(partition: Iterator[dict]) -> Iterable[dict]:
        func(partition)
        return ()

    map_partitions(df, process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()
