"""Text-to-number rules shared by every parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional point (or a leading point), optional exponent; white space around it.
PLAIN_NUMBER = r"^[ \t\r\n\f\x0B]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n\f\x0B]*$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (blank, tab, line ends, form feeds)."""
    return F.btrim(c, F.lit(" \t\r\n\f\u000b"))


def to_number(text: Column) -> Column:
    """Field text to DOUBLE; anything but a plain decimal number becomes NULL.

    Spark's own cast would accept ``1.5d`` or ``NaN``; those count as failures here.
    The cast leaves out the white space that the pattern allows.
    """
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def is_nodata(text: Column, value: Column, codes: Column) -> Column:
    """True where a field matches a no-data code, as text or as the same number.

    ``-9999.0`` matches the code ``-9999`` the way a numeric reader treats it.
    """
    t = strip_ws(text)
    as_text = F.array_contains(codes, t)
    as_number = F.exists(codes, lambda code: to_number(code) == value)
    return F.coalesce(as_text | F.coalesce(as_number, F.lit(False)), F.lit(False))


def null_if_in(c: Column, *codes: float) -> Column:
    """NULL where the value equals one of the codes (e.g. a zero pressure)."""
    return F.when(~c.isin(*codes), c)


def nan_to_null(c: Column) -> Column:
    """Spark keeps NaN as a value; the library only ever uses NULL for missing."""
    return F.when(~F.isnan(c), c)
