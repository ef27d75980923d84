"""Shared Spark helpers for corpus operators: checkpointing, size-checked broadcasts and text-derived columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mirrorline.execution import new_storage_path, get_shared_dir, get_min_partitions
from mirrorline.llm.texts import iter_chunks
from mirrorline.sources.folders import Folder, Staging

MAX_BROADCAST_ROWS = 1_000_000
_TASK_BYTES = 256 << 20

Annotator = Callable[[pa.Array], Sequence]

# Use small row groups to limit writer memory when rows contain full documents.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder on shared storage for large intermediate results, and delete it on exit."""
    with Staging(Folder.at(get_shared_dir(spark))) as staging:
        yield f"{staging.folder.uri}/{staging.path}"


def checkpoint_to_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as compressed Parquet on shared storage so it survives executor loss, and read it back."""
    path = path or new_storage_path(df.sparkSession, "corpus")
    df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join and broadcast it if it has at most ``MAX_BROADCAST_ROWS`` rows.

    Columns must be fixed-width. Larger tables use a shuffle join, where adaptive query execution can handle skew.
    """
    lookup_df = checkpoint_to_parquet(df)
    return (
        broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


def repartition_by_group(
    df: DataFrame, group_column: str, n_groups: int, group_bytes: int
) -> DataFrame:
    """Repartition by a group ID in ``[0, n_groups)``. Unlike hash partitioning, this distributes groups evenly."""
    n_partitions = min(
        n_groups,
        max(get_min_partitions(df.sparkSession), n_groups * group_bytes // _TASK_BYTES),
    )
    return df.repartitionById(n_partitions, group_column)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def to_valid_utf8(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_keyed_texts(
    docs_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``doc_id, text_hash, text``. The hash distinguishes rows with null or duplicate IDs."""
    return docs_df.select(
        col(id_column).cast("long").alias("doc_id"),
        xxhash64(text_column).alias("text_hash"),
        to_valid_utf8(text_column).alias("text"),
    )


def filter_by_decisions(
    docs_df: DataFrame, decisions_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the rows of ``docs_df`` that are marked ``kept`` in ``decisions_df``.

    ``decisions_df`` must contain ``doc_id, text_hash, kept`` for every input row. Rows with the same ID and
    text share their decisions: if only some are marked ``kept``, they are deduplicated to one row.
    """
    flags_df = decisions_df.groupBy("doc_id", "text_hash").agg(
        F.max("kept").alias("some"), F.min("kept").alias("every")
    )
    dropped_df = materialize_lookup(flags_df.filter(~col("every")))
    join_cond = docs_df[id_column].eqNullSafe(dropped_df["doc_id"]) & (
        xxhash64(docs_df[text_column]) == dropped_df["text_hash"]
    )
    kept_df = docs_df.join(dropped_df, join_cond, "left_anti")
    duplicate_keys_df = dropped_df.filter(col("some"))
    if duplicate_keys_df.isEmpty():
        return kept_df
    return kept_df.unionByName(
        docs_df.join(duplicate_keys_df, join_cond, "left_semi").dropDuplicates(
            [id_column, text_column]
        )
    )


def annotate(
    df: DataFrame,
    text_column: str,
    annotator_factory: Callable[[], Annotator],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``text_column``, replacing existing columns of the same name.

    Each task calls ``annotator_factory`` once and passes the annotator chunks of complete texts, with nulls as
    empty strings. The annotator must return one array per output column. Other columns never leave the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = annotator_factory()
        for texts in batches:
            for chunk in iter_chunks(texts):
                columns = zip(annotator(texts[chunk]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(values, f.type) for values, f in columns], fields=fields
                )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    annotate_udf = arrow_udf(annotate_batches, result_type).asNondeterministic()
    result_column = temp_column_name()
    annotated_df = df.withColumn(
        result_column, annotate_udf(to_valid_utf8(text_column))
    )
    return annotated_df.withColumns(
        {name: col(result_column)[name] for name in result_type.names}
    ).drop(result_column)
