"""Helpers for building small test inputs and comparing results."""

import gzip
import math
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from curbflow.schemas import BIGINT, GREEN_TRIP_SCHEMA, LINE_SCHEMA, TEXT, columns
from curbflow.sources.dataset import table_path

TABLES = (
    "taxi_zone",
    "trip",
    "yellow_trip",
    "fhv_trip",
    "zone_csv",
    "green_csv",
    "yellow_csv",
    "fhv_csv",
    "topic_message",
)

DATASET_ZONE = columns(location_id=BIGINT, borough=TEXT, zone=TEXT, service_zone=TEXT)
DATASET_TRIP = columns(
    **{field.name: field.dataType for field in GREEN_TRIP_SCHEMA}
    | {"store_and_fwd_flag": TEXT, "pu_location_id": BIGINT, "do_location_id": BIGINT}
)

at = datetime.fromisoformat


def make_trips_df(spark, trips):
    """Build a green trips DataFrame from dicts, filling omitted columns with null."""
    rows = [tuple(trip.get(name) for name in DATASET_TRIP.names) for trip in trips]
    return spark.createDataFrame(rows, DATASET_TRIP)


def make_zones_df(spark, names_by_id):
    """Build a single-borough zones DataFrame from a mapping of location ID to zone name."""
    return spark.createDataFrame(
        [(id_, "North", name, None) for id_, name in names_by_id.items()], DATASET_ZONE
    )


def make_line_rows(files):
    """Build (file_path, byte_pos, raw_line) rows from a mapping of file path to lines."""
    rows = []
    for path, lines in files.items():
        byte_pos = 0
        for line in lines:
            rows.append((path, byte_pos, line))
            byte_pos += len(line.encode()) + 1
    return rows


def make_lines_df(spark, files):
    return spark.createDataFrame(make_line_rows(files), LINE_SCHEMA)


def write_files(folder, files, line_end="\n"):
    """Write the files to disk, compressing those ending in ``.gz``, and return the folder path."""
    for name, lines in files.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        content = "".join(line + line_end for line in lines).encode()
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    return str(folder)


def read_archived_files(data_dir, table):
    """Read a dataset's line archive table into a mapping of file path to ordered lines."""
    files = defaultdict(list)
    for row in (
        pq.read_table(table_path(data_dir, table)).sort_by("byte_pos").to_pylist()
    ):
        files[row["file_path"]].append(row["raw_line"])
    return dict(files)


def run_sql(query, data_dir):
    """Run a DuckDB query against a dataset and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def to_multiset(rows):
    """Convert rows to a multiset in which NaN equals NaN. Floats are compared exactly."""
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return tuple(value) if isinstance(value, list) else value


def assert_rows(df, expected):
    actual = to_multiset(df.collect())
    expected = to_multiset(expected)
    assert (actual - expected, expected - actual) == (Counter(), Counter())


def assert_matches_sql(df, query, data_dir):
    expected_columns, expected_rows = run_sql(query, data_dir)
    assert df.columns == expected_columns
    assert_rows(df, expected_rows)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
