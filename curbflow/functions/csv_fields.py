"""Split CSV lines into fields and handle quoting.

A field either contains no double quotes or is fully quoted, with ``""`` as an escaped quote. Any
other use of quotes makes the line *malformed*. Spark's CSV reader can't be used for this: it accepts
stray quotes, truncates or pads every record to one width, and applies one header to all files.

Nearly all lines have no quotes and use a plain split. The patterns use possessive quantifiers,
so matching takes linear time and constant stack space on lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|[^",]*+)'


def is_well_formed(line: Column) -> Column:
    return ~line.contains(QUOTE) | line.rlike(rf"\A{FIELD}(?:,{FIELD})*+\z")


def field_texts(line: Column) -> Column:
    """Split a well-formed line into unquoted, untrimmed fields."""
    # A line never contains a newline, so one can safely replace each comma that delimits fields.
    newline_delimited = F.regexp_replace(
        F.concat(F.lit(","), line), rf',(?:"({QUOTED_TEXT})"|([^",]*+))', "\n$1$2"
    )
    unescaped = F.replace(
        F.substr(newline_delimited, F.lit(2)), F.lit(QUOTE * 2), F.lit(QUOTE)
    )
    return F.when(line.contains(QUOTE), F.split(unescaped, "\n")).otherwise(
        F.split(line, ",")
    )


def split_raw_fields(text: Column, separator: str = ",") -> Column:
    """Split well-formed text into fields, preserving quotes. The separator must start with a comma."""
    return F.regexp_extract_all(
        F.concat(F.lit(separator), text), F.lit(f"{separator}({FIELD})")
    )


def parse_fields_strictly(line: Column) -> Column:
    """Parse a line into fields, or return null if it is malformed. Unquoted empty fields become null."""
    return F.when(is_well_formed(line), F.transform(split_raw_fields(line), unquote))


def quote(text: Column) -> Column:
    """Quote a field as needed to round-trip through :func:`unquote`. Null becomes an unquoted empty field."""
    quoted = F.concat(
        F.lit(QUOTE), F.replace(text, F.lit(QUOTE), F.lit(QUOTE * 2)), F.lit(QUOTE)
    )
    needs_quotes = (text == "") | text.rlike(r'[,"\r\n]')
    return F.when(needs_quotes, quoted).otherwise(F.coalesce(text, F.lit("")))


def unquote(written: Column) -> Column:
    """Unquote a raw field. An unquoted empty field becomes null, and a quoted one becomes an empty string."""
    inner = F.substr(written, F.lit(2), F.length(written) - 2)
    unescaped = F.replace(inner, F.lit(QUOTE * 2), F.lit(QUOTE))
    return F.when(written.startswith(QUOTE), unescaped).when(written != "", written)
