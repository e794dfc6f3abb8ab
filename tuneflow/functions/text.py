"""Column expressions for delimited text.

The landing files separate fields by exactly four spaces; a single space is part
of a value.  Records may carry a leading tab or separator and usually end with a
trailing separator, which the splitter drops rather than turning into an empty
field.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEP = "    "  # four spaces between fields
WHITESPACE_RUN = "[ \\t\\n\\r\\f]+"  # the characters that separate words
SIGNED_INTEGER = "^ *[+-]?[0-9]+ *\\z"  # ASCII digits, optional sign, padded by spaces


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(line: Column | str) -> Column:
    """Remove one carriage return at the end of a line."""
    line = _col(line)
    return F.when(line.endswith("\r"), F.substring(line, 1, F.length(line) - 1)).otherwise(line)


def drop_leading_tab(line: Column | str) -> Column:
    """Remove one leading tab."""
    line = _col(line)
    return F.when(line.startswith("\t"), F.substring(line, 2, 1 << 30)).otherwise(line)


def drop_leading_marker(line: Column | str, sep: str = FIELD_SEP) -> Column:
    """Remove one leading tab, or else one leading separator."""
    line = _col(line)
    return (F.when(line.startswith("\t"), F.substring(line, 2, 1 << 30))
            .when(line.startswith(sep), F.substring(line, len(sep) + 1, 1 << 30))
            .otherwise(line))


def drop_trailing_empty(fields: Column | str) -> Column:
    """Cut the empty strings at the end of an array; leading and inner ones stay."""
    fields = _col(fields)
    last_filled = F.array_position(F.reverse(F.transform(fields, lambda x: x != "")), True)
    keep = F.when(last_filled == 0, F.lit(0)).otherwise(F.size(fields) - last_filled + 1)
    return F.slice(fields, 1, keep)


def split_fields(line: Column | str, sep: str = FIELD_SEP) -> Column:
    """Split on exactly ``sep`` and drop trailing empty fields.

    ``sep`` is matched literally, left to right, so five spaces give a field
    that starts with a space and eight give an empty inner field.
    """
    return drop_trailing_empty(F.split(_col(line), _regex_literal(sep)))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in ".[]{}()\\*+?^$|" else ch for ch in text)


def field(fields: Column | str, index: int) -> Column:
    """Zero-based field access that gives null past the end."""
    return F.get(_col(fields), index)


def tokens(text: Column | str) -> Column:
    """Words of a text: maximal runs of characters other than space, tab, LF, CR, FF."""
    parts = F.split(F.coalesce(_col(text), F.lit("")), WHITESPACE_RUN)
    return F.filter(parts, lambda t: t != "")


def file_role(file_name: Column | str) -> Column:
    """The text of a file name before its first ``_`` (the whole name if none)."""
    return F.substring_index(_col(file_name), "_", 1)


def nominal_date(file_name: Column | str) -> Column:
    """The YYYYMMDD date written right after the role, or null."""
    text = F.regexp_extract(_col(file_name), "^[^_]*_([0-9]{8})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyyMMdd"))


def strict_long(text: Column | str) -> Column:
    """Parse an optionally signed ASCII integer padded by spaces; null if invalid.

    Null also when the value does not fit in 64 bits.  Unlike a plain cast it
    rejects decimals, thousands separators and non-ASCII digits.
    """
    text = _col(text)
    return F.when(text.rlike(SIGNED_INTEGER), F.trim(text).try_cast("bigint"))


def spelling(text: Column | str) -> Column:
    """The text with every run of white space made one space, and none at either end."""
    return F.trim(F.regexp_replace(_col(text), WHITESPACE_RUN, " "))


def canonical(text: Column | str) -> Column:
    """What spellings of one text have in common: lower case, then composed characters.

    Spark has no expression for composed characters, so this one runs in Python;
    apply it to distinct values.
    """
    def fold(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t.lower()), na_action="ignore")

    return F.pandas_udf(fold, "string")(_col(text))
