"""Calendar helpers: reporting windows, period keys and month labels.

Periods are ``yyyyMM`` integers and months ``yyyy-MM`` text, as the dashboard shows them.
Windows are computed once from the ``as_of`` parameter, so they reach the Parquet scan as
literal predicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from callfunnel import params
from callfunnel.functions.text import strip_space

_DAY_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"


def as_date(as_of: dt.date | str | None) -> dt.date:
    """The reporting date as a ``date``; ``None`` gives the default."""
    if as_of is None:
        return params.DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of)[:10])


def window_start(as_of: dt.date | str | None = None, months: int = 12) -> dt.date:
    """First day of the month ``months`` before the month of ``as_of``."""
    d = as_date(as_of)
    index = d.year * 12 + (d.month - 1) - months
    return dt.date(index // 12, index % 12 + 1, 1)


def window_start_period(as_of: dt.date | str | None = None, months: int = 12) -> int:
    """``window_start`` as a ``yyyyMM`` integer."""
    d = window_start(as_of, months)
    return d.year * 100 + d.month


def window_start_month(as_of: dt.date | str | None = None, months: int = 12) -> str:
    """``window_start`` as ``yyyy-MM`` text."""
    d = window_start(as_of, months)
    return f"{d.year:04d}-{d.month:02d}"


def parse_day(text: Column) -> Column:
    """A valid date written ``yyyy-MM-dd``, alone or followed by a space and a time; else null."""
    return F.when(text.rlike(_DAY_TEXT), F.substring(text, 1, 10).try_cast("date"))


def month_of(day: Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(day, "yyyy-MM")


def period_of(ts: Column) -> Column:
    """``yyyyMM`` integer of a date or timestamp."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def period_month(period: Column) -> Column:
    """``yyyyMM`` period as ``yyyy-MM`` text: first four digits, a hyphen, the next two."""
    s = period.cast("string")
    return F.concat(F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2))


def month_index(month: Column) -> Column:
    """Months since year 0 of ``yyyy-MM`` text, null when the month number is not 1 to 12.

    Consecutive calendar months have consecutive indexes, so window frames over the index
    reach the previous calendar month rather than the previous row.
    """
    year = F.substring(month, 1, 4).try_cast("int")
    num = F.substring(month, 6, 2).try_cast("int")
    return F.when(num.between(1, 12), year * 12 + num - 1)


def period_index(period: Column) -> Column:
    """Months since year 0 of a ``yyyyMM`` period (null for month numbers outside 1 to 12)."""
    num = period % 100
    return F.when(num.between(1, 12), (F.floor(period / 100) * 12 + num - 1).cast("int"))


def index_month(index: Column) -> Column:
    """``yyyy-MM`` text of a month index."""
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"),
                           (index % 12 + 1).cast("int"))


def period_label(period: Column) -> Column:
    """Short Spanish label of a period: 202601 gives ``ENE-26``; month numbers outside 1 to 12
    give null."""
    num = (period % 100).cast("int")
    names = F.array(*[F.lit(m) for m in params.MONTH_LABELS])
    year2 = F.lpad((F.floor(period / 100) % 100).cast("string"), 2, "0")
    return F.when(num.between(1, 12),
                  F.concat(F.element_at(names, num), F.lit("-"), year2))


def service_month(month_text: Column, year: Column) -> Column:
    """Billing service month as ``yyyy-MM`` from month text such as ``'03.- Marzo'`` and the year.

    The month number is the leading digits of the trimmed text (13 is accepted and gives
    ``yyyy-13``); null when there are no leading digits or either part is not above 0.
    """
    digits = F.regexp_extract(strip_space(month_text), r"^([0-9]+)", 1)
    num = F.when(digits != "", digits.try_cast("int"))
    ok = (num > 0) & (year > 0)
    return F.when(ok, F.format_string("%d-%02d", year, num))
