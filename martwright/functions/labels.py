"""Normalization of manually entered labels such as statuses, payment types and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, when

UNKNOWN = "unknown"
MIXED = "mixed"

# Normalized labels that are treated as null.
EMPTY_LABELS = ("", "nan", "none")

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean_label(column: Column | str) -> Column:
    """Trim and lowercase a label, returning null for values in `EMPTY_LABELS`."""
    label = lower(btrim(column, lit(WHITE_SPACE)))
    return when(~label.isin(*EMPTY_LABELS), label)


def or_unknown(column: Column | str) -> Column:
    """Replace null with 'unknown', leaving other values unchanged."""
    return coalesce(column, lit(UNKNOWN))


def label_or_unknown(column: Column | str) -> Column:
    """Return the normalized label, or 'unknown' if it is null or in `EMPTY_LABELS`."""
    return or_unknown(clean_label(column))
