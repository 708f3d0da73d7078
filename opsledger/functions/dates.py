"""Date expressions: completed years, anniversaries and day keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_date(d: dt.date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` as an integer."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def completed_years(birth: Column | str, as_of: dt.date | str | Column) -> Column:
    """Whole years from ``birth`` to ``as_of``.

    Computed from ``yyyyMMdd`` integers, so someone born on 29 February turns
    a year older on 1 March of a non-leap year, as calendar age does.
    """
    return F.floor((date_key(_lit_date(as_of)) - date_key(_col(birth))) / 10000).cast("int")


def _anniversary(birth: Column, year: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    day = F.when((F.month(birth) == 2) & (F.dayofmonth(birth) == 29) & ~leap, F.lit(28)) \
        .otherwise(F.dayofmonth(birth))
    return F.make_date(year, F.month(birth), day)


def anniversary_offset(birth: Column | str, as_of: dt.date | str) -> Column:
    """Days from ``as_of`` to the nearest anniversary of ``birth``.

    The anniversary is looked for in the year of ``as_of`` and the years on
    either side, so windows across a year end work; 29 February falls on
    28 February in non-leap years. Negative when the anniversary is earlier.
    """
    day = _lit_date(as_of)
    b = _col(birth)
    year = F.year(day)
    offsets = [F.datediff(_anniversary(b, year + k), day) for k in (-1, 0, 1)]
    nearest = F.array_sort(F.array(*[F.struct(F.abs(o).alias("dist"), o.alias("off"))
                                     for o in offsets]))
    return F.when(b.isNotNull(), nearest[0]["off"])
