"""Text helpers: issue messages and the planning systems' date formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(v: Column) -> Column:
    """A double as text with exactly two decimals, rounded half away from
    zero from its shortest decimal form (-4.165 gives -4.17)."""
    return F.format_string("%.2f", v)


def number_text(x: float) -> str:
    """A threshold as written in messages: 0 rather than 0.0."""
    return str(int(x)) if float(x).is_integer() else repr(float(x))


def tenths_half_up(numerator: str, denominator: str) -> str:
    """SQL text of ``100 * numerator / denominator`` rounded half up to one
    decimal (e.g. 31.4, 7.0), computed in integers so that no float rounding
    can creep in; the arguments are SQL expressions of non-negative counts."""
    t = f"((2000 * ({numerator}) + ({denominator})) div (2 * ({denominator})))"
    return f"concat(CAST({t} div 10 AS STRING), '.', CAST({t} % 10 AS STRING))"


_DAY_MONTH_YEAR = r"^\d{1,2}-[A-Za-z]{3}-\d{2}$"


def parse_day_month_year(text: Column) -> Column:
    """Parse ``dd-Mon-yy`` text (one-digit days allowed, month name in any
    case, years 2000-2099) after trimming; anything else, including
    impossible days such as 31-Feb, gives null."""
    t = F.trim(text)
    return F.when(t.rlike(_DAY_MONTH_YEAR), F.try_to_date(t, "d-MMM-yy"))


_STAMP = r"^(\d{2}[A-Za-z]{3}\d{4}):(\d{2}):(\d{2}):([0-5]\d)$"


def parse_stamp(text: Column) -> Column:
    """Parse ``ddMONyyyy:HH:MM:SS`` text as a timestamp without time zone.

    The date and the clock are parsed apart and combined with
    ``try_make_timestamp_ntz``, so no session time zone or daylight-saving
    gap can shift the value; far-future stamps such as year 5999 survive.
    Null or unparsable text gives null.
    """
    t = F.trim(text)
    day = F.try_to_date(F.regexp_extract(t, _STAMP, 1), "ddMMMyyyy")
    hh, mi, ss = (F.regexp_extract(t, _STAMP, i) for i in (2, 3, 4))
    ok = t.rlike(_STAMP)
    return F.when(ok, F.try_make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        hh.cast("int"), mi.cast("int"), ss.cast("int")))
