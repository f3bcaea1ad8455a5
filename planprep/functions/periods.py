"""Calendar periods as Spark column expressions.

A time level names the period grid a forecast is cut into:

* ``D`` / ``DAY``: every day is its own period;
* ``W.n`` / ``WEEK.n``: seven-day weeks starting on weekday ``n``
  (1 Sunday, 2 Monday, ..., 7 Saturday, taken modulo 7); bare ``W`` starts
  on Sunday;
* ``M`` / ``MONTH``: calendar months.

The level string is parsed once on the driver; what runs on the executors is
plain date arithmetic (``date_sub``, ``pmod``, ``trunc``, ``last_day``) that
stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_WEEK_STARTS = tuple(f"W.{n}" for n in range(1, 8))
CALENDAR_LEVELS = ("D", "W") + ALL_WEEK_STARTS + ("M",)

_LEVEL = re.compile(r"^(D|DAY|M|MONTH|W|WEEK)(?:\.(-?\d+))?$")


@dataclass(frozen=True)
class TimeLevel:
    kind: str  # 'D', 'W' or 'M'
    week_start: int = 1  # weekday number, 1 Sunday .. 7 Saturday

    @property
    def label(self) -> str:
        return f"W.{self.week_start}" if self.kind == "W" else self.kind


def parse_level(level: str | TimeLevel) -> TimeLevel:
    """Parse a time level; unknown levels raise instead of acting as daily."""
    if isinstance(level, TimeLevel):
        return level
    m = _LEVEL.match(level.strip().upper())
    if not m:
        raise ValueError(f"unknown time level {level!r}; use D, W, W.1..W.7 or M")
    head, n = m.group(1), m.group(2)
    if head in ("D", "DAY", "M", "MONTH"):
        if n is not None:
            raise ValueError(f"time level {level!r} takes no weekday")
        return TimeLevel(head[0])
    week_start = 1 if n is None else (int(n) - 1) % 7 + 1
    return TimeLevel("W", week_start)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(d: Column | str, level: str | TimeLevel) -> Column:
    """First day of the period of ``level`` that contains date ``d``."""
    lvl, d = parse_level(level), _col(d)
    if lvl.kind == "D":
        return d
    if lvl.kind == "M":
        return F.trunc(d, "MM")
    # dayofweek: 1 = Sunday .. 7 = Saturday, like the week-start numbering.
    return week_start(d, lvl.week_start)


def week_start(d: Column | str, weekday: Column | int) -> Column:
    """Latest day on or before ``d`` that falls on ``weekday`` (1 Sunday ..
    7 Saturday); ``weekday`` may be a column, so one pass can serve several
    week grids."""
    d = _col(d)
    n = F.lit(weekday) if isinstance(weekday, int) else weekday
    return F.date_sub(d, F.pmod(F.dayofweek(d) - n, F.lit(7)))


def period_end(d: Column | str, level: str | TimeLevel) -> Column:
    """Last day (inclusive) of the period of ``level`` that contains ``d``."""
    lvl, d = parse_level(level), _col(d)
    if lvl.kind == "D":
        return d
    if lvl.kind == "M":
        return F.last_day(d)
    return F.date_add(period_start(d, lvl), 6)


def period_step(level: str | TimeLevel) -> Column:
    """The distance between consecutive period starts, as an interval."""
    lvl = parse_level(level)
    return {"D": F.expr("INTERVAL 1 DAY"), "W": F.expr("INTERVAL 7 DAYS"),
            "M": F.expr("INTERVAL 1 MONTH")}[lvl.kind]


def period_starts_between(start: Column | str, end: Column | str, level: str | TimeLevel) -> Column:
    """Array of the starts of every period that ``[start, end]`` touches.

    ``start <= end`` must hold (callers filter first): ``sequence`` raises on
    an inverted interval with a positive step.
    """
    return F.sequence(period_start(start, level), _col(end), period_step(level))


def inclusive_days(start: Column | str, end: Column | str) -> Column:
    """Days in ``[start, end]``, both ends counted."""
    return F.datediff(_col(end), _col(start)) + F.lit(1)
