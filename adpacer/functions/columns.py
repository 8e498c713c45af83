"""Tolerant column expressions: path segments, numeric text, flags, ratios.

The exports carry ids inside slash paths and numbers inside text, and the
report must never fail on one bad value.  These helpers return NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, optional spaces around.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A non-negative integer id written as text.
INTEGER_TEXT = r"^[0-9]+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment(path: Column | str, index: int) -> Column:
    """Segment ``index`` (from 0) of a '/'-separated path; NULL out of range."""
    return F.get(F.split(col_(path), "/"), index)


def to_long_id(text: Column | str) -> Column:
    """Text of digits read as a 64-bit id; NULL when empty, signed or not digits."""
    t = col_(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def segment_id(path: Column | str, index: int) -> Column:
    """Path segment read as an integer id."""
    return to_long_id(segment(path, index))


def numeric_text(text: Column | str) -> Column:
    """Number or numeric text as a double; NULL for anything else."""
    t = col_(text)
    return F.when(t.rlike(NUMERIC_TEXT), F.trim(t).try_cast("double"))


def bool_text(text: Column | str) -> Column:
    """'true' / 'false' in any letter case as a boolean; NULL otherwise."""
    t = F.lower(col_(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def nonzero(c: Column | str) -> Column:
    """The value, or NULL where it is zero (zero means unset)."""
    c = col_(c)
    return F.when(c != 0, c)


def first_nonzero(*cols: Column | str) -> Column:
    """First argument that is neither NULL nor zero."""
    return F.coalesce(*[nonzero(c).cast("double") for c in cols])


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL for a NULL or zero divisor."""
    d = col_(den).cast("double")
    return F.when(d != 0, col_(num).cast("double") / d)


def micros(c: Column | str) -> Column:
    """Currency micros as currency units."""
    return col_(c).cast("double") / 1e6
