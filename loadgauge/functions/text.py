"""Text expressions: trimming, fences and number formatting for report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FENCE = "```"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def strip_fences(col: Column, trim: bool = True) -> Column:
    """Drop every line starting with a code fence when the text starts with one.

    Lines are rejoined with newlines; with ``trim`` the result of a fenced
    text is stripped of surrounding white space.
    """
    kept = F.array_join(F.filter(F.split(col, "\n", -1), lambda line: ~line.startswith(FENCE)), "\n")
    if trim:
        kept = strip_ws(kept)
    return F.when(col.startswith(FENCE), kept).otherwise(col)


def py_float_text(col: Column) -> Column:
    """Shortest text that reads back to the double, spelled as Python does.

    Java and Python agree (``3.0``, ``1.29``) except that Java switches to
    exponent form from 1e7 on; there the plain decimal is printed instead.
    """
    plain = F.regexp_replace(col.cast("decimal(38,6)").cast("string"),
                             r"0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    big = (F.abs(col) >= F.lit(1e7)) & (F.abs(col) < F.lit(1e16))
    return F.when(col.isNull(), F.lit(None)).when(big, plain).otherwise(col.cast("string"))


def thousands(col: Column) -> Column:
    """Integer with comma thousands separators (``f"{n:,}"``)."""
    return F.format_number(col.cast("long"), 0)


def fixed_decimals(col: Column, digits: int = 2) -> Column:
    """Number with exactly ``digits`` decimals and no separators."""
    return F.format_string(f"%.{digits}f", col.cast("double"))


def encodable(text: str | None) -> str | None:
    """``text`` with lone surrogates, which UTF-8 cannot hold, as question marks."""
    return None if text is None else text.encode("utf-8", "replace").decode("utf-8")
