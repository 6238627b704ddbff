"""Calendar helpers: completed years and half-open month ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_years(birth, as_of) -> Column:
    """Completed years from ``birth`` to ``as_of``.

    Someone born on 29 February is a year older on 1 March, not on 28
    February: the years between the dates, less one while (month, day) of
    ``as_of`` is before the birthday.
    """
    b = _col(birth)
    a = _col(as_of)
    before_birthday = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def month_start(year: int, month: int) -> dt.datetime:
    return dt.datetime(year, month, 1)


def month_range(ts, year: int, month: int) -> Column:
    """``start <= ts < next start``: a range Parquet statistics can prune on."""
    start = month_start(year, month)
    nxt = month_start(year + (month == 12), 1 if month == 12 else month + 1)
    c = _col(ts)
    return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(nxt).cast("timestamp_ntz"))


def year_month(ts) -> list[Column]:
    c = _col(ts)
    return [F.year(c).cast("int").alias("year"), F.month(c).cast("int").alias("month")]
