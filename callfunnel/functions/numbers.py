"""Numeric coercion and rounding as native column expressions.

Measures arrive as hand-typed text (``' 12.7'``, ``'1,5'``, ``'NaN'``).  Spark 4 runs in ANSI
mode, so every parse is guarded by a pattern and a ``try_`` cast rather than relying on a cast
raising or returning null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callfunnel.functions.text import WHITE_SPACE, strip_space

# Plain decimal text: optional sign, digits, at most one dot.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# The same between white space, with the signed integer part as its group.
_WHOLE_PART = rf"^{WHITE_SPACE}*+([+-]?[0-9]*+)(?:\.[0-9]*+)?{WHITE_SPACE}*+$"


def truncated_count(text: Column) -> Column:
    """Plain decimal text truncated toward zero as a long; anything else, or null, gives 0.

    One anchored pattern skips white space around the text, checks that it is plain decimal and
    captures its signed integer part, so truncation is exact whatever the number of decimals; text that does not
    match, or has no integer digits, reads 0.
    """
    whole = F.regexp_extract(text, _WHOLE_PART, 1)
    return F.coalesce(whole.try_cast("bigint"), F.lit(0)).cast("bigint")


def truncate(x: Column) -> Column:
    """Truncate a double toward zero as a long; null and NaN give 0."""
    clean = F.when(F.isnan(x), F.lit(None)).otherwise(x)
    return F.coalesce(F.when(clean >= 0, F.floor(clean)).otherwise(F.ceil(clean)),
                      F.lit(0)).cast("bigint")


def zero_if_missing(x: Column) -> Column:
    """A double measure with null and NaN replaced by 0."""
    return F.coalesce(F.nanvl(x, F.lit(None).cast("double")), F.lit(0.0))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def parse_decimal(text: Column) -> Column:
    """Trimmed plain decimal text as a double, else null (``'NaN'`` and ``''`` give null)."""
    s = strip_space(text)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def parse_local_decimal(text: Column) -> Column:
    """Text with dots grouping thousands and a decimal comma (``40.844,79``) as a double.

    Dots are dropped and commas become the decimal point; the result must then be plain.
    """
    s = F.translate(F.regexp_replace(strip_space(text), r"\.", ""), ",", ".")
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))
