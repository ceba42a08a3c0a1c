"""Text expressions: tokens and code points, all JVM-side regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, carriage return
# and line feed. A tab does not separate tokens.
TOKEN_PATTERN = r"[^ \r\n]+"


def tokens(text: Column) -> Column:
    """The non-empty tokens of a text column, in order, as an array."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def code_points(word: Column) -> Column:
    """The characters of a text as an array of one-code-point strings.

    Characters outside the Basic Multilingual Plane stay whole.
    """
    return F.split(word, "")
