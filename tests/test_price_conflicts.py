"""Price conflicts on rows made up for the test, against a day-by-day count."""

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from planprep.operators.price_conflicts import price_conflicts

DAY = date(2024, 1, 1)
SCHEMA = "S INT, PRICE DOUBLE, PERIOD_START_DT DATE, PERIOD_END_DT DATE"
LAST = 40  # no finite interval reaches this day
rows = st.tuples(st.sampled_from([1, 2, None]), st.sampled_from([0.0, -1.0, 2.5, 3.0, None, float("nan")]),
                 st.integers(0, 20), st.one_of(st.none(), st.integers(0, 25)))


def day_by_day(prices):
    found = []
    for series in {p[0] for p in prices}:
        own = [p for p in prices if p[0] == series and p[1] is not None and p[1] == p[1]]
        run = None
        for day in range(LAST + 1):
            held = {p for _, p, first, last in own if first <= day and (last is None or first <= last and day <= last)}
            if len(held) > 1:
                run = run or [day, set()]
                run[1] |= held
            if run and (len(held) < 2 or day == LAST):
                end = None if len(held) > 1 else DAY + timedelta(day - 1)
                found.append((series, DAY + timedelta(run[0]), end, min(run[1]), max(run[1])))
                run = None
    return found


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rows, max_size=14))
def test_runs_are_those_of_a_day_by_day_count(spark, prices):
    table = spark.createDataFrame([(s, p, DAY + timedelta(a), None if b is None else DAY + timedelta(b))
                                   for s, p, a, b in prices], SCHEMA)
    got = [tuple(r) for r in price_conflicts(table, ["S"]).collect()]
    assert sorted(got, key=str) == sorted(day_by_day(prices), key=str)
