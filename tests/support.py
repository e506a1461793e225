"""Test helpers for building inputs and comparing results as multisets of rows."""

import os
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.folders import Folder
from tallymart.sources.catalog import SOURCES


class Stopped(Exception):
    """Raised to simulate the process being killed."""


def write_file(path, source, rows):
    """Write tuples to a single Parquet file using the source's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SOURCES[source].schema))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_sources(folder, **tables):
    """Write each source as three Parquet files and return the folder. Omitted sources are empty."""
    for source in SOURCES:
        for part in range(3):
            path = Path(folder) / f"{source}.parquet" / f"{part}.parquet"
            write_file(path, source, tables.get(source, [])[part::3])
    return str(folder)


def add_files(folder, file_stem, **tables):
    """Add a `<file_stem>.parquet` file to each given source and return the folder."""
    for source, rows in tables.items():
        write_file(
            Path(folder) / f"{source}.parquet" / f"{file_stem}.parquet", source, rows
        )
    return str(folder)


def list_data_files(*tables):
    """Return the Parquet files in the current version of the given tables."""
    return {file for table in tables for file in table.read().inputFiles()}


def get_partition_dirs(files):
    """Return the partition directories that contain the given files."""
    return {re.search(r"/version=\d+/(.*)/", file)[1] for file in files}


def run_sql(source_dir, sql):
    """Run a DuckDB query over the sources and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for source in SOURCES:
            path = Path(source_dir) / f"{source}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {source} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result):
    """Collect the rows of a DataFrame or Arrow table as a list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to nine significant digits."""
    rows = rows if isinstance(rows, list) else collect_tuples(rows)
    return Counter(
        tuple(f"{round(v, 12) + 0:.9g}" if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_matches_sql(df, source_dir, sql):
    """Assert that a DataFrame's columns, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(source_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


def inject_failure(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.where(F.raise_error("failed on purpose").isNull())


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        partition_id
        for (partition_id,) in collect_tuples(df.select(F.spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


@contextmanager
def unreadable(files):
    """Temporarily corrupt files so that reads fail, preserving their sizes and timestamps."""
    paths = [Path(unquote(urlparse(file).path)) for file in files]
    originals = [(path, path.read_bytes(), path.stat()) for path in paths]

    def rewrite_files(corrupt):
        for path, content, file_stat in originals:
            path.write_bytes(bytes(len(content)) if corrupt else content)
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    rewrite_files(corrupt=True)
    try:
        yield
    finally:
        rewrite_files(corrupt=False)


@contextmanager
def stopping_at_commit(monkeypatch, table_name):
    """Simulate a crash after a table's files are written but before they are committed."""
    original_create_text = Folder.create_text

    def create_text_or_raise(folder, name, text):
        if name.startswith("version=") and folder.path(name).endswith(
            f"/{table_name}/{name}"
        ):
            raise Stopped(table_name)
        original_create_text(folder, name, text)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "create_text", create_text_or_raise)
        yield
