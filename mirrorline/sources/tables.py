"""Schemas and readers for the Parquet tables that record crawls, deliveries and downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirrorline.execution import repartition_by_workload
from mirrorline.sources.folders import Folder

SCHEMAS = {
    "specs": "spec_id bigint, pattern string, symbol_glob string",
    "landing_pages": "url string, html string",
    "listing_pages": "prefix string, marker string, xml string, attempts int, error string, fetched_at timestamp_ntz",
    "remote_objects": "url string, content binary",
    "remote_faults": "url string, attempt int, error string",
    "manifest_lines": "manifest string, delivered_at timestamp_ntz, line_no bigint, line string",
    "bundles": "path string, content binary",
    "mirror_files": "path string, size bigint, modified_at timestamp_ntz",
    "mirror_contents": "path string, content binary",
    "failures": (
        "run_id string, stage string, manifest string, url string, attempts int, error string, failed_at timestamp_ntz"
    ),
    "fetch_log": (
        "request_id bigint, run_id string, manifest string, url string, attempt int, started_at timestamp_ntz, "
        "elapsed_ms bigint, status int, size bigint, error string"
    ),
}

# Files moved into an inbox keep their modification times, and Spark's default maxFileAge would skip
# any that are more than a week older than the newest file.
INBOX_OPTIONS = {
    "recursiveFileLookup": True,
    "maxFilesPerTrigger": 10_000,
    "maxFileAge": "36500d",
}


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read ``<tables_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{tables_dir}/{table_name}.parquet"
    )


def read_specs(spark: SparkSession, location: str) -> DataFrame:
    """Read specs from a CSV file with a header. Lines that start with ``#`` are comments."""
    reader = spark.read.schema(SCHEMAS["specs"]).options(
        header=True, enforceSchema=False, comment="#", mode="FAILFAST"
    )
    return reader.csv(Folder.at(location).uri, escape='"')


def read_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``listing_pages`` for parsing, repartitioning if the highly compressed files yield too few partitions."""
    pages_df = read_table(spark, tables_dir, "listing_pages")
    is_underpartitioned = (
        2 * pages_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    )
    return (
        repartition_by_workload(pages_df, "prefix", "marker")
        if is_underpartitioned
        else pages_df
    )


def stream_inbox(spark: SparkSession, inbox: str, table_name: str) -> DataFrame:
    """Stream Parquet files recursively from ``inbox``, using the schema of ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**INBOX_OPTIONS)
        .parquet(inbox)
    )


def stream_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Stream a table's files. The braces turn the path into a glob, so it can match a single file."""
    return stream_inbox(spark, f"{tables_dir}/{{{table_name}.parquet}}", table_name)
