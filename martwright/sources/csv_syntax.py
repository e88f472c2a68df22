"""Column expressions for parsing RFC 4180 CSV. A record ends at LF or CRLF outside quotes.

A quote opens a quoted field only at the start of the field. Possessive quantifiers keep matching
linear and avoid stack overflows on long input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

_QUOTED_PATTERN = r'(?:"[^"]*+")*+'
_CELL_PATTERN = _QUOTED_PATTERN + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_FIELD_PATTERN = f"({_QUOTED_PATTERN}[^,]*+),"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_QUOTED_PATTERN}(?!")[^,]*+,)*+{_QUOTED_PATTERN}"'


def split_records(text: Column) -> Column:
    """Split a file's contents into records, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_fields(record: Column | str) -> Column:
    """Split a record into raw fields, to be decoded with `unquoted`.

    Most records are unquoted, or fully quoted with no embedded quotes, and take a fast path.
    """
    record = col(record) if isinstance(record, str) else record
    newline_delimited = replace(_strip_outer_quotes(record), lit('","'), lit("\n"))
    all_quoted = (
        record.like('"%"') & ~record.contains("\n") & ~newline_delimited.contains('"')
    )
    return (
        when(~record.contains('"'), split(record, ","))
        .when(all_quoted, split(newline_delimited, "\n"))
        .otherwise(regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1))
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes if the field is quoted."""
    unescaped = replace(_strip_outer_quotes(field), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def has_unclosed_quote(record_prefix: Column) -> Column:
    """Return whether the text ends inside a quoted field."""
    return record_prefix.contains('"') & record_prefix.rlike(_UNCLOSED_QUOTE_PATTERN)


def _strip_outer_quotes(quoted: Column) -> Column:
    return substr(quoted, lit(2), length(quoted) - 2)
