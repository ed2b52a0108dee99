"""Rendering numbers and rows as text lines, JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(c: Column) -> Column:
    """The shortest decimal that reads back as the same double: '.0' on whole
    numbers, ``d.dddE<n>`` outside 1e-3..1e7, ``NaN`` / ``Infinity`` spelled out.

    The JVM's own text has a digit too many for some values of 16 digits and
    more, so for those 15 to 17 digits are tried first. Subnormal numbers (below
    2.3e-308) keep the JVM's text.
    """
    text = c.cast("string")
    long = F.length(F.regexp_replace(text, "E.*|[^0-9]", "")) > 15
    finite = ~c.isin(float("inf"), float("-inf")) & ~F.isnan(c)
    return F.when(long & finite, F.coalesce(*[t for n in (15, 16, 17) for t in _with_digits(c, n)], text)).otherwise(text)


def _with_digits(c: Column, digits: int) -> tuple[Column, Column]:
    """``c`` with so many digits, rounded and cut off, each null if it reads back
    as another double. Both are needed: the JVM rounds its own digits, not ``c``."""
    cut = F.regexp_replace(F.format_string(f"%.{digits}e", c), "[0-9]e", "e")
    return _if_same(c, F.format_string(f"%.{digits - 1}e", c)), _if_same(c, cut)


def _if_same(c: Column, written: Column) -> Column:
    mantissa = F.regexp_replace(F.regexp_replace(written, "e.*", ""), r"0+$", "")
    exponent = F.regexp_replace(written, r"^.*e\+?", "").cast("int").cast("string")
    scientific = F.concat(mantissa, F.when(mantissa.endswith("."), "0").otherwise(""), F.lit("E"), exponent)
    plain = F.regexp_replace(written.try_cast("decimal(38,20)").cast("string"), r"0+$", "")
    plain = F.concat(plain, F.when(plain.endswith("."), "0").otherwise(""))
    size = F.abs(c)
    return F.when(written.cast("double") == c, F.when((size >= 1e-3) & (size < 1e7), plain).otherwise(scientific))


def long_text(c: Column) -> Column:
    """An integer in plain decimal; null stays null."""
    return c.cast("string")


def csv_line(*cols: Column) -> Column:
    """Fields joined by ',' with an empty field for null."""
    return F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in cols])
