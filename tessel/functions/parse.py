"""Strict, JVM-side parsing of delimited text fields.

All helpers return Column expressions, so parsing runs inside whole-stage
code generation with no Python in the hot path. Fields that do not parse
become null; callers decide whether that marks a line invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal number: optional sign, digits with an optional fraction,
# optional exponent. [0-9] keeps full-width and other non-ASCII digits out;
# \z anchors at the very end (Java's $ would also accept a trailing line
# terminator such as a carriage return).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An ASCII base-10 integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

_INF = float("inf")


def drop_one_cr(line: Column) -> Column:
    """Remove a single carriage return at the very end of the line."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Split on ',' keeping empty fields, then trim spaces from each field."""
    return F.transform(F.split(line, ",", -1), lambda f: F.trim(f))


def split_fields_ws(line: Column) -> Column:
    """Split on ',' and trim all white space (tabs, CR, ...) from each field."""
    return F.transform(F.split(line, ",", -1),
                       lambda f: F.regexp_replace(f, r"^\s+|\s+$", ""))


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, finite double (NaN compares above +inf)."""
    return c.isNotNull() & (F.abs(c) < F.lit(_INF))


def parse_decimal(field: Column) -> Column:
    """The field as a double when it is an ASCII decimal number, else null."""
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))


def parse_finite_decimal(field: Column) -> Column:
    """As ``parse_decimal`` but null when the value overflows to infinity."""
    v = parse_decimal(field)
    return F.when(is_finite(v), v)


def parse_long(field: Column) -> Column:
    """The field as a 64-bit integer when it is an ASCII base-10 integer in
    range, else null."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def element(arr: Column, i: int) -> Column:
    """1-based array element, null when the array is shorter."""
    return F.when(F.size(arr) >= i, F.element_at(arr, i))
