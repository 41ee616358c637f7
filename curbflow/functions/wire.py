"""The message format of the ride topics: UTF-8 text with a comma and a space between fields.

The plain format has no escaping, so a field that contains the separator shifts all later fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "


def join_fields(fields: Column) -> Column:
    """Serialize an array of fields as message text. Nulls become empty strings to preserve field positions."""
    return F.array_join(fields, SEPARATOR, "")


def is_utf8(value: Column) -> Column:
    return F.is_valid_utf8(value.cast("string"))


def message_text(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def split_message(value: Column, max_splits: int | None = None) -> Column:
    """Split a message into untrimmed fields. A null value yields null; an empty value yields one field.

    If ``max_splits`` is given, the text after that many fields is left unsplit in the last element.
    """
    return F.split(
        message_text(value), SEPARATOR, -1 if max_splits is None else max_splits + 1
    )
