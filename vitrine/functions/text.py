"""Text expressions: missing-value tokens and Unicode white-space stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that the feed reader treats as a missing value in every column
# (exact match, case as shown, no trimming).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# The 29 characters that count as white space when stripping text:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The text a missing label takes once it is turned into text.
MISSING_TEXT = "nan"


def missing_to_null(col: Column | str) -> Column:
    """Null when the text equals one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def to_text(col: Column | str, missing: str = MISSING_TEXT) -> Column:
    """Text form of a value: a null becomes ``missing``, then it is stripped."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_ws(F.coalesce(c.cast("string"), F.lit(missing)))
