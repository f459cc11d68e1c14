"""Date rules: plausibility ranges, birth dates, age and shift text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def plausible_event_date(date: str | Column, extraction: str | Column,
                         earliest: dt.date, days_after: int) -> Column:
    """True when ``earliest <= date < extraction + days_after``.

    A NULL date or extraction date gives NULL, which a filter drops.
    """
    d = _c(date)
    return (d >= F.lit(earliest)) & (d < F.date_add(_c(extraction), days_after))


def clean_shift_days(text: str | Column) -> Column:
    """Normalize a site's largest date-shift text.

    Empty text becomes ``'0'``; other text is lower-cased and every ``'na'`` is
    replaced by ``'0'`` (so ``'NaN'`` gives ``'0n'``). NULL stays NULL.
    """
    t = _c(text)
    return F.when(t == "", F.lit("0")).otherwise(F.regexp_replace(F.lower(t), "na", "0"))


def shift_days_as_int(cleaned: str | Column) -> Column:
    """Cleaned shift text read as a 32-bit integer, NULL when it is not one."""
    return F.trim(_c(cleaned)).try_cast("int")


def impute_birth_date(year: str | Column, month: str | Column, day: str | Column,
                      default_month: int = 7, default_day: int = 1) -> Column:
    """Birth date from its parts.

    A NULL or 0 month becomes ``default_month`` and a NULL or 0 day
    ``default_day``. A NULL year, or parts that make no calendar date
    (31 April, 30 February, month 13), give NULL.
    """
    y, m, d = _c(year), _c(month), _c(day)
    m = F.when(m.isNull() | (m == 0), F.lit(default_month)).otherwise(m)
    d = F.when(d.isNull() | (d == 0), F.lit(default_day)).otherwise(d)
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when(y.isNull(), F.lit(None).cast("date")).otherwise(F.try_to_date(text, "yyyy-MM-dd"))


def plausible_birth_date(dob: str | Column, max_shift_days: Column,
                         earliest: dt.date, as_of: dt.date) -> Column:
    """``dob`` when it lies in [earliest, as_of + max_shift_days], else NULL."""
    b = _c(dob)
    latest = F.date_add(F.lit(as_of), max_shift_days)
    return F.when(b.between(F.lit(earliest), latest), b)


def age_in_years(index: str | Column, dob: str | Column) -> Column:
    """Completed years from ``dob`` to ``index``; negative when born after it.

    ``months_between`` counts whole months between two month-ends or equal days
    of month, so a birthday on 29 February is reached on 28 February of a
    common year.
    """
    return F.floor(F.months_between(_c(index), _c(dob), False) / 12).cast("bigint")
