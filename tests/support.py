"""Helpers for building test data and comparing results."""

import io
import warnings
import zipfile
from collections import Counter
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from mirrorline.sources.tables import SCHEMAS

BASE_URL = "https://archive.example"
ENDPOINT = "https://bucket.example/b"
LANDING_HTML = f"<script>var BUCKET_URL = '{ENDPOINT}';</script>"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(records, schema):
    """Create an Arrow table from tuples and a DDL schema such as ``"url string, size bigint"``."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record, strict=True)) for record in records],
        arrow_schema,
    )


def create_df(spark, records, schema):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of a recorded table."""
    table = create_arrow_table(records, SCHEMAS.get(schema, schema))
    # Pass timestamps as strings, since PySpark would interpret Arrow timestamps in the session time zone.
    timestamp_cols = [
        field.name for field in table.schema if pa.types.is_timestamp(field.type)
    ]
    cast_schema = pa.schema(
        field.with_type(pa.string()) if field.name in timestamp_cols else field
        for field in table.schema
    )
    df = spark.createDataFrame(table.cast(cast_schema))
    return df.withColumns(
        {name: df[name].cast("timestamp_ntz") for name in timestamp_cols}
    )


def write_table(path, records, table_name):
    """Write tuples to a single Parquet file using the schema of ``table_name``."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(records, SCHEMAS[table_name]), path)


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_records(tables_dir, table_name):
    """Read a table's rows as tuples without using Spark."""
    return _to_tuples(pq.read_table(f"{tables_dir}/{table_name}.parquet"))


def to_multiset(result):
    """Convert a DataFrame or iterable of tuples to a multiset, rounding floats to 12 significant digits."""
    records = _to_tuples(result.toArrow()) if hasattr(result, "toArrow") else result
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in record
        )
        for record in records
    )


def _run_sql_to_arrow(tables_dir, query):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def run_sql(tables_dir, query):
    """Run a DuckDB query against the tables in ``tables_dir`` and return the rows as tuples."""
    return _to_tuples(_run_sql_to_arrow(tables_dir, query))


def assert_matches_sql(result_df, tables_dir, query):
    """Assert that the DataFrame is non-empty and matches the query's columns, types and rows."""
    actual = result_df.toArrow()
    expected = _run_sql_to_arrow(tables_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = to_multiset(_to_tuples(actual))
    expected_rows = to_multiset(_to_tuples(expected))
    assert expected_rows, "the tables give this query nothing to show"
    assert actual_rows == expected_rows, (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    )


def build_listing_xml(keys=(), directories=(), truncated="false", next_marker=None):
    """Build a bucket listing XML response. Each key is a string or a ``(key, size, modified_at)`` tuple."""

    def build_element(tag, text):
        return "" if text is None else f"<{tag}>{escape(str(text))}</{tag}>"

    objects = [(key, None, None) if isinstance(key, str) else key for key in keys]
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n<ListBucketResult xmlns="urn:example:listing">'
        + build_element("NextMarker", next_marker)
        + build_element("IsTruncated", truncated)
        + "".join(
            f"<Contents>{build_element('Key', key)}{build_element('LastModified', modified_at)}{build_element('Size', size)}</Contents>"
            for key, size, modified_at in objects
        )
        + "".join(
            f"<CommonPrefixes>{build_element('Prefix', name)}</CommonPrefixes>"
            for name in directories
        )
        + "</ListBucketResult>"
    )


def build_zip_bytes(*members, compression=zipfile.ZIP_DEFLATED):
    """Build an in-memory ZIP file from ``(name, text)`` members. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, text in members:
            archive.writestr(name, text)
    return buffer.getvalue()


def read_zip_members(path):
    """Return the sorted ``(name, text)`` members of a ZIP file, raising on a CRC mismatch."""
    with zipfile.ZipFile(path) as archive:
        return sorted(
            (entry.filename, archive.read(entry).decode())
            for entry in archive.infolist()
        )


def write_files(root_dir, files):
    """Write a ``{path: bytes}`` mapping under ``root_dir`` and return the directory path as a string."""
    for name, content in files.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_bytes(content)
    return str(root_dir)


def read_files(root_dir):
    """Return ``{path: bytes}`` for all files under ``root_dir``, including hidden files."""
    return {
        str(path.relative_to(root_dir)): path.read_bytes()
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }
