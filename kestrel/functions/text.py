"""Parsing of text fields as column expressions (JVM side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, after trimming spaces.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c) -> Column:
    """True when the text, trimmed of spaces, is an optional sign and digits."""
    return F.trim(_col(c)).rlike(INTEGER_TEXT)


def parse_int(c, dtype: str = "int") -> Column:
    """The integer value of integer text, null for anything else.

    Values outside the range of ``dtype`` are null too, so a caller can treat
    null as invalid.
    """
    c = _col(c)
    return F.when(is_integer_text(c), F.trim(c).try_cast(dtype))


def split_all(c, sep: str = ",") -> Column:
    """Split at every separator, keeping empty and trailing fields."""
    return F.split(_col(c), sep, -1)


def split_tokens(c, sep: str = ",") -> Column:
    """Split like the JVM's String.split: trailing empty tokens are dropped.

    An empty line gives one empty token and a line of only separators gives
    none; interior empty tokens are kept.
    """
    c = _col(c)
    body = F.rtrim(c, F.lit(sep))
    return F.when((c != "") & (body == ""), F.array().cast("array<string>")).otherwise(
        F.split(body, sep, -1))
