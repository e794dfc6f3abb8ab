"""Column expressions shared by the readers, parsers and operators."""

from tuneflow.functions.lists import clean_tags, distinct_tags, head
from tuneflow.functions.text import (
    FIELD_SEP,
    drop_leading_marker,
    drop_leading_tab,
    drop_trailing_cr,
    drop_trailing_empty,
    field,
    file_role,
    nominal_date,
    split_fields,
    strict_long,
    tokens,
)

__all__ = [
    "FIELD_SEP", "clean_tags", "distinct_tags", "drop_leading_marker",
    "drop_leading_tab", "drop_trailing_cr", "drop_trailing_empty", "field",
    "file_role", "head", "nominal_date", "split_fields", "strict_long", "tokens",
]
