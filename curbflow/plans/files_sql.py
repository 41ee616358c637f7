"""DuckDB reference queries for :mod:`curbflow.plans.files`."""

from pyspark.sql.types import StructType

from curbflow.schemas import GREEN_TRIP_SCHEMA, YELLOW_TRIP_SCHEMA, ZONE_SCHEMA
from curbflow.sql_terms import (
    headers,
    try_cast_integer,
    join_sql,
    narrowest_type,
    number,
    records,
    well_formed_records,
    try_cast,
)


def _cells(table: str, records_sql: str) -> str:
    """Build a subquery that unpivots records by their file's header columns. Empty ``text`` is null."""
    return f"""(
        SELECT file_path, column_no, column_name, nullif(fields[column_no], '') AS text
        FROM (
            SELECT file_path, unnest(range(1, len(names) + 1))::INTEGER AS column_no,
                   unnest(names) AS column_name
            FROM {headers(table)}
        ) LEFT JOIN {records_sql} USING (file_path)
    )"""


def _sampled_types(fleet: str) -> str:
    sample_sql = f"""(
        SELECT * FROM {well_formed_records(f"{fleet}_csv")}
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY byte_pos) <= 100
    )"""
    return f"""
        SELECT '{fleet}' AS fleet, file_path, column_no, column_name,
               {narrowest_type("text")} AS column_type
        FROM {_cells(f"{fleet}_csv", sample_sql)} GROUP BY 2, 3, 4
    """


def _violations(source: str, target: str, schema: StructType) -> str:
    is_invalid = join_sql(
        f"{try_cast(f'strict[{n}]', field.dataType)} IS NULL"
        for n, field in enumerate(schema, start=1)
    )
    return f"""
        SELECT '{target}' AS target_table, file_path, byte_pos, NULL::VARCHAR AS column_name,
               if(strict IS NULL, 'malformed', 'field_count') AS fault, NULL::VARCHAR AS field_text
        FROM {records(source)} WHERE len(strict) IS DISTINCT FROM {len(schema)}
        UNION ALL
        SELECT '{target}', file_path, byte_pos, column_name, 'invalid_value', text
        FROM (
            SELECT file_path, byte_pos, unnest({schema.names}) AS column_name,
                   unnest(strict) AS text, unnest([{is_invalid}]) AS is_invalid
            FROM {records(source)} WHERE len(strict) = {len(schema)}
        ) WHERE text IS NOT NULL AND is_invalid
    """


YELLOW_CELLS = _cells("yellow_csv", well_formed_records("yellow_csv"))

CSV_SCAN_RAGGED = f"""
SELECT file_path, byte_pos,
       CASE sign(len(fields) - 7) WHEN -1 THEN 'short' WHEN 0 THEN 'ok' WHEN 1 THEN 'long'
                                  ELSE 'malformed' END AS shape,
       len(fields)::INTEGER AS field_count, fields AS field_texts
FROM {records("fhv_csv")}
"""

CSV_SCAN_INFERRED = f"""
SELECT file_path, column_no, column_name, {narrowest_type("text")} AS column_type,
       count(text) AS filled_rows,
       if(column_type IN ('bigint', 'double'), min({number("text")}), NULL) AS min_value,
       if(column_type IN ('bigint', 'double'), max({number("text")}), NULL) AS max_value
FROM {YELLOW_CELLS} GROUP BY 1, 2, 3
"""

CSV_SAMPLE_SCHEMA = f"{_sampled_types('green')} UNION ALL {_sampled_types('fhv')}"

ROW_INDEX = f"""
SELECT file_path, byte_pos,
       row_number() OVER (PARTITION BY file_path ORDER BY byte_pos) - 1 AS row_index
FROM {well_formed_records("yellow_csv")}
"""

IS_MISTYPED = join_sql(
    (
        f"WHEN '{field.name}' THEN {try_cast('text', field.dataType)} IS NULL"
        for field in YELLOW_TRIP_SCHEMA
    ),
    " ",
)

SCHEMA_DRIFT = f"""
WITH found AS (
    SELECT file_path, column_no, lower(column_name) AS name,
           list_position({YELLOW_TRIP_SCHEMA.names}, lower(column_name)) AS pinned_no,
           count(text) FILTER (CASE lower(column_name) {IS_MISTYPED} END) AS bad_values
    FROM {YELLOW_CELLS} GROUP BY file_path, column_no, column_name
    QUALIFY column_no = min(column_no) OVER (PARTITION BY file_path, lower(column_name))
),
pinned AS (
    SELECT file_path, unnest({YELLOW_TRIP_SCHEMA.names}) AS name FROM yellow_csv WHERE byte_pos = 0
)
SELECT file_path, name AS column_name, 'mistyped' AS drift, bad_values FROM found WHERE bad_values > 0
UNION ALL
SELECT file_path, name, 'added', NULL FROM found WHERE pinned_no IS NULL
UNION ALL
SELECT file_path, name, 'moved', NULL FROM found WHERE pinned_no <> column_no
UNION ALL
SELECT file_path, name, 'missing', NULL FROM pinned ANTI JOIN found USING (file_path, name)
"""

COPIED_FILES = """
SELECT file_path, min(file_path) OVER (PARTITION BY content) AS original, len(content) AS line_count
FROM (SELECT file_path, list((byte_pos, raw_line) ORDER BY byte_pos) AS content FROM yellow_csv GROUP BY 1)
QUALIFY file_path <> original
"""

CHECK_COLUMN_TYPES = f"""
{_violations("zone_csv", "taxi_zone", ZONE_SCHEMA)}
UNION ALL
{_violations("green_csv", "trip", GREEN_TRIP_SCHEMA)}
"""

CHECK_PRIMARY_KEY = f"""
WITH incoming AS (
    SELECT {try_cast_integer("strict[1]", "INTEGER")}::BIGINT AS id, count(*) AS incoming_rows
    FROM {well_formed_records("zone_csv")} WHERE strict[1] IS NULL OR id IS NOT NULL GROUP BY 1
)
SELECT id AS location_id, count(location_id) AS stored_rows, incoming_rows
FROM incoming LEFT JOIN taxi_zone ON location_id = id
GROUP BY id, incoming_rows HAVING id IS NULL OR stored_rows + incoming_rows > 1
"""
