"""Shared pieces of the DuckDB statements in the ``_sql`` modules.

Those statements say what each job must return, as plainly as SQL allows and with no thought of scale.
They read views named after a dataset's tables. They share no logic with the jobs, so that the tests
that compare the two mean something.
"""

from collections.abc import Callable, Iterable

from pyspark.sql.types import DataType, StructField, StructType

SQL_TYPES = {
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "FLOAT",
    "double": "DOUBLE",
    "timestamp_ntz": "TIMESTAMP",
}


def join_sql(parts: Iterable[str], separator: str = ", ") -> str:
    return separator.join(parts)


def build_select_list(
    schema: StructType, value: Callable[[int, StructField], str]
) -> str:
    """A select list with one named value per column; positions count from 1."""
    return join_sql(
        f"{value(n, field)} AS {field.name}" for n, field in enumerate(schema, start=1)
    )


def decimal_amount(amount: str) -> str:
    return f"(CASE WHEN abs({amount}::DOUBLE) < 1e12 THEN {amount}::DOUBLE::VARCHAR::DECIMAL(18, 2) END)"


def total(amount: str) -> str:
    return f"sum({decimal_amount(amount)})::DOUBLE"


def month(time: str) -> str:
    return f"strftime({time}, '%Y-%m')"


def format_timestamp(time: str) -> str:
    return f"strftime({time}, '%Y-%m-%d %H:%M:%S')"


def diff_seconds(start: str, end: str) -> str:
    return f"trunc((epoch_us({end}) - epoch_us({start}))::DECIMAL(30, 0) * 0.000001)::BIGINT"


def base(text: str) -> str:
    return f"nullif(upper(trim({text}, ' ')), '')"


def try_cast_integer(text: str, sql_type: str = "BIGINT", lenient: bool = False) -> str:
    fraction = r"(\.[0-9]+)?" if lenient else ""
    return f"TRY_CAST(regexp_extract({text}, '^ *([+-]?[0-9]+){fraction} *$', 1) AS {sql_type})"


def number(text: str, sql_type: str = "DOUBLE") -> str:
    form = r"^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$"
    parsed = f"TRY_CAST(regexp_extract({text}, '{form}', 1) AS {sql_type})"
    return f"(CASE WHEN isfinite({parsed}) THEN {parsed} END)"


def try_cast_timestamp(text: str) -> str:
    form = r"^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$"
    parsed = f"TRY_CAST(regexp_extract({text}, '{form}', 1) AS TIMESTAMP)"
    return f"(CASE WHEN {parsed} >= TIMESTAMP '0001-01-01' THEN {parsed} END)"


def try_cast(text: str, data_type: DataType, lenient: bool = False) -> str:
    """The value of ``text`` in a column's type, or null if it isn't valid."""
    sql_type = SQL_TYPES.get(data_type.simpleString())
    if sql_type is None:
        length = getattr(data_type, "length", None)
        return (
            f"(CASE WHEN length({text}) <= {length} THEN {text} END)"
            if length
            else text
        )
    if sql_type == "TIMESTAMP":
        return try_cast_timestamp(text)
    return (
        number(text, sql_type)
        if sql_type in ("FLOAT", "DOUBLE")
        else try_cast_integer(text, sql_type, lenient)
    )


def split_lines(table: str) -> str:
    """A subquery of the lines with ``fields``, and ``strict`` fields in which unquoted empty is null.

    Both are null for a malformed line.
    """
    field = '("([^"]|"")*"|[^",]*)'
    return f"""(
        SELECT *, list_transform(strict, lambda text: coalesce(text, '')) AS fields
        FROM (
            SELECT *, CASE WHEN regexp_full_match(raw_line, '{field}(,{field})*') THEN list_transform(
                regexp_extract_all(',' || raw_line, ',{field}', 1),
                lambda text: CASE WHEN text LIKE '"%' THEN replace(text[2:-2], '""', '"')
                                  ELSE nullif(text, '') END
            ) END AS strict
            FROM {table}
        )
    )"""


def records(table: str) -> str:
    return f"(SELECT * FROM {split_lines(table)} WHERE byte_pos > 0 AND raw_line <> '')"


def well_formed_records(table: str) -> str:
    return f"(SELECT * FROM {records(table)} WHERE fields IS NOT NULL)"


def headers(table: str) -> str:
    """A subquery of each file's header ``names``, also in lower case."""
    return f"""(
        SELECT file_path, fields AS names, list_transform(fields, lambda name: lower(name)) AS lowered
        FROM {split_lines(table)} WHERE byte_pos = 0
    )"""


def narrowest_type(text: str) -> str:
    """Aggregate: the name of the first type for which all non-null texts are valid."""
    return f"""CASE WHEN count({text}) = 0 THEN 'string'
                    WHEN count({try_cast_integer(text)}) = count({text}) THEN 'bigint'
                    WHEN count({number(text)}) = count({text}) THEN 'double'
                    WHEN count({try_cast_timestamp(text)}) = count({text}) THEN 'timestamp'
                    ELSE 'string' END"""


def utf8_text(blob: str) -> str:
    """The bytes as text. They are cut into whole or broken-off sequences, and the latter replaced."""
    more = "[89AB]."
    sequence = (
        f"(C[2-9A-F]|D.){more}"
        f"|(E0[AB].|E[1-9ABCEF]{more}|ED[89].)({more})?"
        f"|(F0[9AB].|F[1-3]{more}|F48.)({more}){{0,2}}"
        "|.."
    )
    return f"""coalesce(try(decode({blob})), array_to_string(list_transform(
        regexp_extract_all(hex({blob}), '{sequence}'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))
    ), ''))"""


MESSAGES = f"""(
    SELECT *, string_split(value_text, ', ') AS fields
    FROM (SELECT *, {utf8_text("msg_value")} AS value_text FROM topic_message)
)"""

# Both feeds with the texts of their ids and their parsed times.
FEED_MESSAGES = f"""(
    SELECT *,
           fields[if(topic = 'green_tripdata', 6, 4)] AS pulocationid,
           fields[if(topic = 'green_tripdata', 7, 5)] AS dolocationid,
           {try_cast_timestamp("fields[2]")} AS pickup_time,
           {try_cast_timestamp("fields[3]")} AS dropoff_time
    FROM {MESSAGES} WHERE topic IN ('green_tripdata', 'fhv_tripdata')
)"""
