"""Number cell builders: measures, integers and the audit form of a stored value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _lit, strip_ws

# Optional sign, digits with an optional fraction (or a fraction alone), optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Optional sign, digits, optionally a trailing ".0".
_INTEGER = r"^[+-]?[0-9]+(\.0)?\z"

# Sums of measures are taken in this exact decimal type so that the order of addition
# cannot change a truncated total.
AUDIT_DECIMAL = "decimal(38,8)"


def numeric_text(c) -> Column:
    """A number cell without white space around it and without commas."""
    return F.regexp_replace(strip_ws(c), ",", "")


def decimal_value(text: Column) -> Column:
    """The double that plain decimal or exponent ``text`` stands for, else null."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def finite(value: Column) -> Column:
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def parse_double(c) -> Column:
    """Measure cell -> double: commas removed, plain decimal or exponent form only, else null.

    ``inf``, ``nan``, hex forms, ``12d``, ``5%`` and ``1_000`` give null; so does an
    overflow to infinity.
    """
    return finite(decimal_value(numeric_text(c)))


def parse_int(c) -> Column:
    """Cell -> bigint: optional commas and an optional trailing ``.0``; fractions, exponents,
    text and values outside the 64-bit range give null."""
    t = numeric_text(c)
    return F.when(t.rlike(_INTEGER), F.regexp_replace(t, r"\.0\z", "").try_cast("long"))


def parse_int32(c) -> Column:
    """``parse_int`` narrowed to int; values outside the int range give null."""
    return parse_int(c).try_cast("int")


def _converted(c: Column, kind: str) -> Column:
    """A value in another number type.  One that does not fit is an error, since a total must not lose it; NaN is null."""
    value = c.try_cast(kind)
    too_large = F.raise_error(F.concat(F.lit("beyond the range of audit totals: "), c.cast("string")))
    return F.when(c.isNull() | value.isNotNull() | F.isnan(c.cast("double")), value).otherwise(too_large.cast(kind))


def audit_number(c) -> Column:
    """Audit form of a measure: null counts as 0, then truncated toward zero.  A value beyond the 64-bit range is an error."""
    return F.coalesce(_converted(_lit(c), "long"), F.lit(0).cast("long"))


def exact_sum(c) -> Column:
    """Sum of a double column in exact decimal arithmetic (each value taken at its shortest decimal rendering), so
    truncating the total does not depend on the order of addition.  Values of 1e30 or more are an error."""
    return F.sum(_converted(_lit(c), AUDIT_DECIMAL))


def audit_total(c) -> Column:
    """Exact sum, null counting 0, truncated toward zero, as bigint; a total beyond its range is an error."""
    return audit_number(exact_sum(c))
