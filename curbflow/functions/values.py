"""Parse string fields into typed values.

Spark's casts accept far more than trip files allow, such as ``NaN``, ``1d`` or a bare year as a
timestamp. Each cast is therefore guarded by a format check and returns null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, VarcharType

from curbflow.schemas import BIGINT, DOUBLE, FLOAT, INT, SMALLINT, TEXT, TIMESTAMP_NTZ

# Valid formats. Leading and trailing spaces are ignored.
INTEGER_PATTERN = r"[+-]?[0-9]++"
LENIENT_INTEGER_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} " + TIME_OF_DAY_PATTERN

# Common formats that are guaranteed to be valid without range or calendar checks.
MONTH_DAY_PATTERN = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
FAST_PATH_PATTERNS = {
    SMALLINT: r"[0-9]{1,4}+",
    INT: r"[0-9]{1,9}+",
    BIGINT: r"[0-9]{1,18}+",
    FLOAT: r"-?(?:[0-9]{1,30}+\.?|\.[0-9])[0-9]{0,8}+",
    DOUBLE: r"-?(?:[0-9]{1,30}+\.?|\.[0-9])[0-9]{0,30}+",
    TIMESTAMP_NTZ: rf"[12][0-9]{{3}}-{MONTH_DAY_PATTERN} {TIME_OF_DAY_PATTERN}",
    TEXT: r'[^",]++',
}


def get_fast_path_pattern(data_type: DataType) -> str:
    """Return a regex for common values of the type. Every match is valid, but not every valid value matches.

    Matching a whole line against these patterns validates it without splitting it or casting any field.
    """
    if isinstance(data_type, VarcharType):
        return rf'[^",]{{1,{data_type.length}}}+'
    return FAST_PATH_PATTERNS[data_type]


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid or doesn't fit the type."""
    if data_type == TEXT:
        return text
    if isinstance(data_type, VarcharType):
        return F.when(F.length(text) <= data_type.length, text)
    if isinstance(data_type, IntegralType):
        return F.when(_matches_pattern(text, INTEGER_PATTERN), text.try_cast(data_type))
    if data_type in (FLOAT, DOUBLE):
        return finite_or_null(
            F.when(_matches_pattern(text, NUMBER_PATTERN), text.try_cast(data_type)),
            data_type,
        )
    if data_type == TIMESTAMP_NTZ:
        return F.when(
            _matches_pattern(text, TIMESTAMP_PATTERN), text.try_cast(data_type)
        )
    raise TypeError(f"fields cannot be read as {data_type.simpleString()}")


def parse_leniently(text: Column, data_type: DataType) -> Column:
    """Like :func:`parse_strictly`, but truncate fractions for integer types: ``1.7`` becomes 1."""
    if isinstance(data_type, IntegralType):
        integer_part = F.substring_index(text, ".", 1)
        return F.when(
            _matches_pattern(text, LENIENT_INTEGER_PATTERN),
            integer_part.try_cast(data_type),
        )
    return parse_strictly(text, data_type)


def finite_or_null(number: Column, data_type: DataType) -> Column:
    """Return the float or double unchanged, or null if it is NaN or infinite."""
    # Modulo infinity preserves a finite number and turns an infinite one into NaN. Unlike a
    # comparison it references the expression only once, so the text is parsed once.
    remainder = number % F.lit(float("inf")).cast(data_type)
    return F.nanvl(remainder, F.lit(None).cast(data_type))


def non_empty(text: Column) -> Column:
    return F.when(text != "", text)


def location_id(text: Column) -> Column:
    """Parse a zone id: ``0041``, `` 41`` and ``41.0`` become 41, and invalid input becomes null."""
    return parse_leniently(text, BIGINT)


def base_name(text: Column) -> Column:
    """Trim and uppercase a for-hire base name, returning null if it is blank."""
    return F.upper(non_empty(F.trim(text)))
