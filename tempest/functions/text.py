"""String column expressions with JVM-string semantics, all native to Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_literal(text: str) -> str:
    """A Java regular expression matching ``text`` literally."""
    return "".join("\\" + ch if ch in "\\.[]{}()<>*+-=!?^$|:#&~ '\"/@%," else ch for ch in text)


def split_keep_leading(c: Column | str, sep: str) -> Column:
    """Split a string on the literal ``sep`` the way a JVM ``String.split`` does.

    Empty tokens before or between separators are kept, trailing empty tokens
    are dropped, an empty string gives one empty token, and a string made only
    of separators gives none.
    """
    if not sep:
        raise ValueError("separator must not be empty")
    s = _col(c)
    q = regex_literal(sep)
    stripped = F.regexp_replace(s, f"(?:{q})+\\z", "")
    return (F.when(s == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, q, -1)))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: a character outside the basic plane counts 2."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def double_text(c: Column | str) -> Column:
    """A double as the shortest text that reads back exactly, JVM style.

    At least one decimal (``25.0``, ``-0.0``), exponent form such as ``1.0E7``
    from 10^7 up and below 10^-3, and ``NaN`` / ``Infinity`` spelled out.
    """
    return _col(c).cast("double").cast("string")


def strip_bom_cr(c: Column | str) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(_col(c), "^\ufeff", ""), "\r\\z", "")


