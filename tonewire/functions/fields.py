r"""Column expressions for parsing a delimited line into fields.

A field that starts with a double quote extends to its closing quote, or to the end of the line if
unterminated. Inside it, ``\"`` and ``\\`` escape a quote and a backslash; elsewhere both characters
are literal.

Spark's CSV reader supports the same dialect, but it detects an incorrect field count only when
every column is read, and it alters lines truncated immediately after a quote or a backslash.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewire.functions import ColumnOrName

# Possessive quantifiers prevent a stack overflow in the regex engine on long inputs.
_QUOTED_BODY = r'(?:[^"\\]++|\\.?+)*+'


def split_fields(line: ColumnOrName, sep: str = ",") -> Column:
    """Split a line into raw fields, preserving quotes."""
    if len(sep) != 1 or sep in '"\\':
        raise ValueError(
            f"the separator must be one character, no quote or backslash: {sep!r}"
        )
    escaped_sep = re.escape(sep)
    field_pattern = f'(?s){escaped_sep}((?:"{_QUOTED_BODY})?+[^{escaped_sep}]*+)'
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(field_pattern), 1)


def ends_inside_quotes(line: Column, sep: str = ",") -> Column:
    """Check for an unterminated quoted field that would make a CSV reader consume the next line."""
    escaped_sep = re.escape(sep)
    closed_fields_pattern = (
        f'(?:(?:"{_QUOTED_BODY})?+[^{escaped_sep}]*+{escaped_sep})*+'
    )
    return line.contains('"') & line.rlike(
        f'(?s)\\A{closed_fields_pattern}"{_QUOTED_BODY}\\z'
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.regexp_replace(field, f'(?s)\\A"({_QUOTED_BODY})"?', "$1")
    unescaped = F.when(
        field.startswith('"'), F.regexp_replace(unquoted, r'\\(["\\])', "$1")
    )
    return F.when(~field.isin("", '"', '""'), unescaped.otherwise(field))
