"""DuckDB SQL equivalents of the queries in :mod:`curbflow.plans.transfers`."""

from curbflow.plans.monthly_sql import FILE_ROWS
from curbflow.schemas import DOUBLE, YELLOW_TRIP_SCHEMA
from curbflow.sql_terms import (
    try_cast_timestamp,
    build_select_list,
    headers,
    try_cast_integer,
    join_sql,
    narrowest_type,
    number,
    well_formed_records,
    try_cast,
)

FINITE_YELLOW_COLUMNS = build_select_list(
    YELLOW_TRIP_SCHEMA,
    lambda _, f: (
        f"if(isfinite({f.name}), {f.name}, NULL)" if f.dataType == DOUBLE else f.name
    ),
)

INFERRED_TABLE_PROFILE = f"""
WITH files AS {headers("yellow_csv")},
names AS (SELECT DISTINCT unnest(lowered) AS column_name FROM files),
loaded AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY byte_pos) - 1 AS place
    FROM {well_formed_records("yellow_csv")} JOIN files USING (file_path)
),
cells AS (
    SELECT column_name, byte_pos, nullif(fields[list_position(lowered, column_name)], '') AS text, false AS is_added
    FROM names LEFT JOIN loaded ON true WHERE column_name <> ''
    UNION ALL
    SELECT column_name, byte_pos, place::VARCHAR, true
    FROM (SELECT 'index' AS column_name EXCEPT FROM names) LEFT JOIN loaded ON true
)
SELECT column_name, if(bool_or(is_added), 'bigint', {narrowest_type("text")}) AS column_type,
       count(byte_pos) AS stored_rows, count(text) AS filled_rows,
       CASE column_type WHEN 'bigint' THEN count(DISTINCT {try_cast_integer("text")})
                        WHEN 'double' THEN count(DISTINCT {number("text")})
                        WHEN 'timestamp' THEN count(DISTINCT {try_cast_timestamp("text")})
                        ELSE count(DISTINCT text) END AS distinct_values,
       if(column_type IN ('bigint', 'double'), min({number("text")}), NULL) AS min_number,
       if(column_type IN ('bigint', 'double'), max({number("text")}), NULL) AS max_number,
       if(column_type = 'timestamp', min({try_cast_timestamp("text")}), NULL) AS min_time,
       if(column_type = 'timestamp', max({try_cast_timestamp("text")}), NULL) AS max_time
FROM cells GROUP BY column_name
"""

_RAW_FIELD_EXPRS = {
    field: f"fields[list_position(lowered, '{field.name}')]"
    for field in YELLOW_TRIP_SCHEMA
}
_HAS_INVALID_VALUE = join_sql(
    (
        f"({expr} <> '' AND {try_cast(expr, field.dataType, lenient=True)} IS NULL)"
        for field, expr in _RAW_FIELD_EXPRS.items()
    ),
    " OR ",
)

STORED_AND_ACCEPTED_TRIPS = f"""
WITH refused AS (
    SELECT file_path FROM {headers("yellow_csv")}
    WHERE names IS NULL OR NOT list_has_all({YELLOW_TRIP_SCHEMA.names}, lowered)
    UNION
    SELECT file_path FROM {well_formed_records("yellow_csv")} JOIN {headers("yellow_csv")} USING (file_path)
    WHERE {_HAS_INVALID_VALUE}
)
SELECT {FINITE_YELLOW_COLUMNS} FROM yellow_trip
UNION ALL
SELECT * EXCLUDE (file_path, source_month) FROM {FILE_ROWS} WHERE file_path NOT IN (FROM refused)
"""
