"""Strict parsing and formatting of numbers and timestamps in logs and label files.

Spark's casts are too lenient for hand-edited data (``1d`` and ``NaN`` parse as doubles,
``2024-02-23 13`` as a timestamp), so each parser validates the format first. Invalid values
become null rather than raising an error, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewire.columns import CLASSES
from tonewire.functions import ColumnOrName, as_column

_DECIMAL = r"\A *[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)? *\z"
_INTEGER = r"\A *[+-]?\d++ *\z"
_TIME = r"\A\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def _cast_if_matches(value: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(value).cast("string")
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_number(value: ColumnOrName) -> Column:
    """Parse a finite decimal as a double, allowing a sign, exponent and surrounding spaces."""
    number = _cast_if_matches(value, _DECIMAL, "double")
    # Adding zero normalises -0.0 to 0.0.
    return F.when(F.abs(number) < float("inf"), number + 0.0)


def parse_integer(value: ColumnOrName) -> Column:
    """Parse digits as a 32-bit integer, allowing a sign and surrounding spaces."""
    return _cast_if_matches(value, _INTEGER, "int")


def parse_time(value: ColumnOrName) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    return _cast_if_matches(value, _TIME, "timestamp_ntz")


def is_class_label(number: ColumnOrName) -> Column:
    return as_column(number).isin(*CLASSES)


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds.

    ``date_format`` would convert a ``timestamp_ntz`` through the session time zone and shift
    values that fall in a daylight-saving gap. Casting to string preserves them.
    """
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def format_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour and format it as ``yyyy-MM-dd HH:00:00``."""
    return F.concat(
        F.substring_index(as_column(timestamp).cast("string"), ":", 1), F.lit(":00:00")
    )


def format_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date").cast("string")


def hours_since_epoch(timestamp: ColumnOrName) -> Column:
    """Return wall-clock hours since the Unix epoch, treating every day as 24 hours."""
    return F.unix_date(as_column(timestamp).cast("date")).cast("long") * 24 + F.hour(
        timestamp
    )
