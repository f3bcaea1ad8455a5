"""Laws of the forecast split, checked on generated intervals."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from planprep.functions.periods import parse_level
from planprep.operators import disaggregate as dis
from tests.test_small_cases import FORECAST_DDL

BASE = dt.date(2015, 1, 1)
interval = st.tuples(st.integers(0, 900), st.integers(0, 120),
                     st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)))
levels = st.sampled_from(["D", "W", "W.1", "W.2", "W.3", "W.4", "W.5", "W.6", "W.7", "M"])


def week_start(d: dt.date, n: int) -> dt.date:
    spark_dow = (d.isoweekday() % 7) + 1  # 1 Sunday .. 7 Saturday
    return d - dt.timedelta(days=(spark_dow - n) % 7)


def period_of(d: dt.date, level: str) -> dt.date:
    lv = parse_level(level)
    if lv.kind == "D":
        return d
    if lv.kind == "M":
        return d.replace(day=1)
    return week_start(d, lv.week_start)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(interval, min_size=1, max_size=40), level=levels)
def test_pieces_tile_each_interval_within_one_period(spark, rows, level):
    data = [(i, 0, 0, 0, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + n), "s", 0, "new", v, v, v)
            for i, (s, n, v) in enumerate(rows)]
    df = spark.createDataFrame(data, FORECAST_DDL)
    pieces = {}
    for r in dis.disaggregate(df, level).collect():
        pieces.setdefault(r.PRODUCT_LVL_ID6, []).append(r)
    for i, (s, n, v) in enumerate(rows):
        got = sorted(pieces[i], key=lambda r: r.PERIOD_DT)
        start, end = BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + n)
        assert got[0].PERIOD_DT == start and got[-1].PERIOD_END_DT == end
        for a, b in zip(got, got[1:]):
            assert b.PERIOD_DT == a.PERIOD_END_DT + dt.timedelta(days=1)
        for p in got:
            assert p.PERIOD_DT <= p.PERIOD_END_DT
            assert period_of(p.PERIOD_DT, level) == period_of(p.PERIOD_END_DT, level)
        if v is None:
            assert all(p.VF_FORECAST_VALUE is None for p in got)
        else:
            total = sum(p.VF_FORECAST_VALUE for p in got)
            assert abs(total - v) <= 1e-8 + 1e-9 * abs(v)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(interval, min_size=1, max_size=30), level=levels)
def test_splitting_twice_equals_splitting_once(spark, rows, level):
    data = [(i, 0, 0, 0, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + n), "s", 0, "new", v, v, v)
            for i, (s, n, v) in enumerate(rows)]
    once = dis.disaggregate(spark.createDataFrame(data, FORECAST_DDL), level)
    twice = dis.disaggregate(once, level)

    def key(r):
        return (r.PRODUCT_LVL_ID6, r.PERIOD_DT, r.PERIOD_END_DT,
                None if r.VF_FORECAST_VALUE is None else round(r.VF_FORECAST_VALUE, 6))
    assert sorted(map(key, once.collect()), key=str) == sorted(map(key, twice.collect()), key=str)
