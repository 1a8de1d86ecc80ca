"""Column expressions for cleaning and matching hand-entered labels."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, octet_length, rlike

# All characters with the Unicode White_Space property. Spark's trim only strips ASCII spaces.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def equals_ignore_case(label: Column | str, expected: str) -> Column:
    """Compare a trimmed label with the ASCII string ``expected``, ignoring case; null if null.

    The length check short-circuits the regex for nearly all labels, so long text adds no cost.
    """
    pattern = lit(f"(?i){re.escape(expected)}")
    return (octet_length(label) == len(expected)) & rlike(label, pattern)
