"""Hand-built rows for the boundaries of each operator."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from planprep.functions.periods import parse_level, period_end, period_start
from planprep.operators import disaggregate as dis
from planprep.operators import findings as fnd
from planprep.operators import issues as iss

D = dt.date
FORECAST_DDL = ("PRODUCT_LVL_ID6 BIGINT, LOCATION_LVL_ID6 BIGINT, CUSTOMER_LVL_ID4 BIGINT, "
                "DISTR_CHANNEL_LVL_ID2 BIGINT, PERIOD_DT DATE, PERIOD_END_DT DATE, SEGMENT_NAME STRING, "
                "DEMAND_TYPE INT, ASSORTMENT_TYPE STRING, VF_FORECAST_VALUE DOUBLE, ML_FORECAST_VALUE DOUBLE, "
                "HYBRID_FORECAST_VALUE DOUBLE")


def forecast_rows(spark, intervals):
    rows = [(1, 2, 3, 4, s, e, "seg", 0, "new", v, v * 2 if v is not None else None, v)
            for s, e, v in intervals]
    return spark.createDataFrame(rows, FORECAST_DDL)


def test_week_starts_for_every_weekday(spark):
    wed = D(2015, 1, 7)
    df = spark.createDataFrame([(wed,)], "d DATE")
    got = df.select(*[period_start("d", f"W.{n}").alias(f"w{n}") for n in range(1, 8)],
                    period_start("d", "W").alias("w")).first()
    assert [got[f"w{n}"] for n in range(1, 8)] == [D(2015, 1, 4), D(2015, 1, 5), D(2015, 1, 6), D(2015, 1, 7),
                                                    D(2015, 1, 1), D(2015, 1, 2), D(2015, 1, 3)]
    assert got["w"] == D(2015, 1, 4)


def test_month_end_in_leap_and_plain_years(spark):
    df = spark.createDataFrame([(D(2016, 2, 10),), (D(2015, 12, 15),)], "d DATE")
    assert [r[0] for r in df.select(period_end("d", "M")).collect()] == [D(2016, 2, 29), D(2015, 12, 31)]


@pytest.mark.parametrize("bad", ["Q", "MONTHLY", "W.x", "D.2", ""])
def test_unknown_levels_raise(bad):
    with pytest.raises(ValueError):
        parse_level(bad)


def test_level_spellings():
    assert parse_level("DAY").kind == "D"
    assert parse_level("WEEK.2").week_start == 2
    assert parse_level("W.9").week_start == 2
    assert parse_level("month").kind == "M"


def test_month_to_monday_weeks_gives_fourteen_pieces(spark):
    df = forecast_rows(spark, [(D(2015, 1, 2), D(2015, 2, 1), 100.0), (D(2015, 2, 2), D(2015, 3, 1), 200.0),
                               (D(2015, 3, 2), D(2015, 4, 1), 300.0)])
    out = dis.disaggregate(df, "W.2").orderBy("PERIOD_DT").collect()
    assert len(out) == 14
    first = out[0]
    assert (first.PERIOD_DT, first.PERIOD_END_DT) == (D(2015, 1, 2), D(2015, 1, 4))
    assert first.VF_FORECAST_VALUE == pytest.approx(100 * 3 / 31)
    assert out[5].VF_FORECAST_VALUE == pytest.approx(50.0)
    assert (out[-1].PERIOD_DT, out[-1].PERIOD_END_DT) == (D(2015, 3, 30), D(2015, 4, 1))
    assert out[-1].VF_FORECAST_VALUE == pytest.approx(300 * 3 / 31)


def test_a_row_inside_one_period_yields_itself(spark):
    df = forecast_rows(spark, [(D(2015, 1, 5), D(2015, 1, 5), 0.1)])
    out = dis.disaggregate(df, "D").collect()
    assert len(out) == 1 and out[0].VF_FORECAST_VALUE == 0.1 and out[0].ML_FORECAST_VALUE == 0.2


def test_february_by_day(spark):
    out = dis.disaggregate(forecast_rows(spark, [(D(2015, 2, 1), D(2015, 2, 28), 28.0)]), "D").collect()
    assert len(out) == 28 and all(r.VF_FORECAST_VALUE == 1.0 for r in out)


def test_month_split_shares_by_days(spark):
    out = dis.disaggregate(forecast_rows(spark, [(D(2015, 1, 2), D(2015, 2, 1), 31.0)]), "M") \
        .orderBy("PERIOD_DT").collect()
    assert [(r.PERIOD_DT, r.PERIOD_END_DT, r.VF_FORECAST_VALUE) for r in out] == [
        (D(2015, 1, 2), D(2015, 1, 31), 30.0), (D(2015, 2, 1), D(2015, 2, 1), 1.0)]


def test_invalid_intervals_are_rejected_not_split(spark):
    df = forecast_rows(spark, [(D(2015, 2, 1), D(2015, 1, 1), 1.0), (None, D(2015, 1, 1), 1.0),
                               (D(2015, 1, 1), None, 1.0), (D(2015, 1, 1), D(2015, 1, 3), None)])
    out = dis.disaggregate(df, "D").collect()
    assert len(out) == 3 and all(r.VF_FORECAST_VALUE is None for r in out)
    assert dis.rejected_rows(df).count() == 3
    profile = dis.split_profile(df, dis.disaggregate(df, "D"), df.columns).first()
    assert (profile.ROWS_IN, profile.ROWS_REJECTED, profile.ROWS_OUT) == (4, 3, 3)
    assert profile.EXPANSION == 3.0


def test_granularity_report(spark):
    df = forecast_rows(spark, [(D(2015, 1, 5), D(2015, 1, 11), 1.0), (D(2015, 1, 5), None, 1.0)])
    got = {r.TIME_LVL: (r.ROWS_NOT_FITTING, r.FITS) for r in dis.granularity_report(df, ["D", "W.2", "M"]).collect()}
    assert got == {"D": (2, False), "W.2": (1, False), "M": (1, False)}


def test_value_range_strict_bound_skips_null_and_nan(spark):
    df = spark.createDataFrame([(1, -1.0), (2, -1.0), (3, 0.0), (4, 1.0), (5, None), (6, float("nan"))],
                               "id INT, v DOUBLE")
    got = fnd.value_range(df, "t", ["v"], 0).collect()
    assert sorted(r.id for r in got) == [1, 2]
    assert got[0].WARNING == "Value v=-1.00 is below threshold 0 in t"
    assert got[0].INPUT_VALUE == 0.0


def test_value_range_message_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(-4.165,), (-12.0,), (-2.675,)], "v DOUBLE")
    texts = sorted(r.WARNING for r in fnd.value_range(df, "t", ["v"], 0).collect())
    assert texts == ["Value v=-12.00 is below threshold 0 in t", "Value v=-2.68 is below threshold 0 in t",
                     "Value v=-4.17 is below threshold 0 in t"]


def test_value_range_many_columns_one_row_per_value(spark):
    df = spark.createDataFrame([(1, -1.0, -2.0), (2, 1.0, -3.0), (3, 1.0, 1.0)], "id INT, a DOUBLE, b DOUBLE")
    got = sorted((r.id, r.INPUT_COLUMN) for r in fnd.value_range(df, "t", ["a", "b"], 0).collect())
    assert got == [(1, "a"), (1, "b"), (2, "b")]


def test_orphan_keys_match_null_with_null(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k BIGINT")
    b = spark.createDataFrame([(1,), (None,)], "k BIGINT")
    assert [r.k for r in fnd.orphan_keys(a, b, ["k"]).collect()] == [2]
    empty = spark.createDataFrame([], "k BIGINT")
    assert sorted((r.k is None, r.k) for r in fnd.orphan_keys(a, empty, ["k"]).collect()) == [
        (False, 1), (False, 2), (True, None)]


def test_orphan_keys_compare_the_whole_key(spark):
    a = spark.createDataFrame([(1, 2)], "x BIGINT, y BIGINT")
    b = spark.createDataFrame([(1, 3), (4, 2)], "x BIGINT, y BIGINT")
    assert [tuple(r) for r in fnd.orphan_keys(a, b, ["x", "y"]).collect()] == [(1, 2)]


def test_table_against_itself_has_no_orphans(spark, sf001):
    from planprep.sources.tables import TableSet
    sell_out = TableSet(spark, sf001).read("in_sell_out")
    assert fnd.orphan_keys(sell_out, sell_out).count() == 0


def test_missing_share_gate(spark):
    a = spark.createDataFrame([(i, D(2020, 1, 1)) for i in range(100)], "PRODUCT_ID BIGINT, PERIOD_DT DATE")
    b2 = a.where("PRODUCT_ID >= 2")
    b3 = a.where("PRODUCT_ID >= 3")
    two = fnd.time_cross_consistency(a, b2, "a", "b", 2)
    three = fnd.time_cross_consistency(a, b3, "a", "b", 2)
    assert two.where("INPUT_TABLE = 'a && b'").count() == 0
    gaps = three.where("INPUT_TABLE = 'a && b'").collect()
    assert len(gaps) == 3 and gaps[0].WARNING == "3 records (3.0%) from a missing in b"


def test_rare_keys_drop_null_ids_and_count_no_null_dates(spark):
    rows = [(1, None), (2, D(2020, 1, 1)), (2, D(2020, 1, 2)), (2, D(2020, 1, 2)),
            (3, D(2020, 1, 1)), (3, D(2020, 1, 2)), (3, D(2020, 1, 3)), (None, D(2020, 1, 1))]
    df = spark.createDataFrame(rows, "PRODUCT_ID BIGINT, PERIOD_DT DATE")
    got = sorted((r.PRODUCT_ID, r.PERIOD_COUNT) for r in fnd.rare_keys(df, ["PRODUCT_ID"], "PERIOD_DT", 2).collect())
    assert got == [(1, 0), (2, 2)]


def test_uncovered_dates_sweep(spark):
    facts = spark.createDataFrame([(1, D(2020, 1, d)) for d in range(1, 11)] + [(2, D(2020, 1, 1)), (1, None)],
                                  "PRODUCT_ID BIGINT, PERIOD_DT DATE")
    intervals = spark.createDataFrame(
        [(1, D(2020, 1, 2), D(2020, 1, 3)), (1, D(2020, 1, 3), D(2020, 1, 4)),  # overlapping
         (1, D(2020, 1, 8), D(2020, 1, 6)),  # inverted: covers nothing
         (1, None, D(2020, 1, 9)),  # no start: covers nothing
         (1, D(2020, 1, 9), None)],  # open end
        "PRODUCT_ID BIGINT, S DATE, E DATE")
    got = sorted((r.PRODUCT_ID, r.PERIOD_DT.day) for r in
                 fnd.uncovered_dates(facts, intervals, ["PRODUCT_ID"], "PERIOD_DT", "S", "E").collect())
    assert got == [(1, 1), (1, 5), (1, 6), (1, 7), (1, 8), (2, 1)]


def test_severity_bands(spark):
    df = spark.createDataFrame([(n,) for n in (0, 10, 11, 100, 101, 1000, 1001)], "n BIGINT")
    got = [r[0] for r in df.select(iss.severity(F.col("n"))).collect()]
    assert got == [None, "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL"]


def test_hierarchy_levels_keep_null_ids(spark):
    df = spark.createDataFrame([(None, 5, "t")], "PRODUCT_ID BIGINT, LOCATION_ID BIGINT, INPUT_TABLE STRING")
    out = iss.hierarchy_levels(df, {"PRODUCT": 8, "LOCATION": 6, "CUSTOMER": 6})
    assert out.columns == ["PRODUCT_LVL_ID8", "LOCATION_LVL_ID6", "PRODUCT_LVL", "LOCATION_LVL", "INPUT_TABLE"]
    assert tuple(out.first()) == (None, 5, 8, 6, "t")


UPSERT_DDL = ("PRODUCT_ID BIGINT, LOCATION_ID BIGINT, CUSTOMER_ID BIGINT, DISTR_CHANNEL_ID BIGINT, "
              "LOCATION_TO_ID BIGINT, PERIOD_DT DATE, ORDER_QTY DOUBLE, MODIFIED_DTTM TIMESTAMP, DELETE_FLG INT")


def _v(customer, qty, hour, flag=0):
    return (1, 2, customer, 1, 3, D(2020, 1, 1), qty, dt.datetime(2020, 2, 1, hour), flag)


def test_life_cycle_moves_shares_and_closes(spark):
    from planprep.operators.life_cycle import apply_life_cycle

    pieces = forecast_rows(spark, [(D(2015, 1, 5), D(2015, 1, 11), 10.0), (D(2015, 1, 12), D(2015, 1, 18), 10.0),
                                   (D(2015, 1, 19), D(2015, 1, 25), 10.0)])
    life = spark.createDataFrame(
        [(1, D(2015, 1, 12), D(2015, 1, 18), 9, 0.25, "re-branding"),
         (1, D(2015, 1, 19), None, None, None, "End-of-life")],
        "PRODUCT_ID BIGINT, PERIOD_START_DT DATE, PERIOD_END_DT DATE, PRODUCT_SUCCESSOR_ID BIGINT, "
        "RELATION_SHARE DOUBLE, PERIOD_TYPE STRING")
    out = apply_life_cycle(pieces, life, "PRODUCT_LVL_ID6", "PRODUCT_ID", "PRODUCT_SUCCESSOR_ID")
    got = sorted((r.PERIOD_DT.day, r.PRODUCT_LVL_ID6, r.VF_FORECAST_VALUE) for r in out.collect())
    assert got == [(5, 1, 10.0), (12, 1, 7.5), (12, 9, 2.5)]


@pytest.mark.parametrize("left, right", [("STRING", "STRING"), ("DOUBLE", "DOUBLE"), ("DOUBLE", "INT"), ("DECIMAL(9,2)", "BIGINT")])
def test_cross_consistency_compares_ids_in_their_own_type(spark, left, right):
    # Made-up ids: text with leading zeros, or fractions that a whole number would cut off.
    values = ["007", "7", "x-1", None] if left == "STRING" else ["1.5", "1", "2", None]
    others = ["7", None] if left == "STRING" else ["1"]
    a = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v STRING, i INT").selectExpr(
        f"CAST(v AS {left}) AS PRODUCT_ID", "i AS LOCATION_ID")
    b = spark.createDataFrame([(v,) for v in others], "v STRING").selectExpr(f"CAST(v AS {right}) AS PRODUCT_ID")
    c = a.selectExpr("PRODUCT_ID", "LOCATION_ID + 1 AS LOCATION_ID")
    tables = {"a": a, "b": b, "c": c}
    pairs = fnd.plan_pairs({n: f.columns for n, f in tables.items()}, [("a", "b"), ("b", "a"), ("a", "c"), ("c", "b")])
    found = fnd.cross_consistency(tables, pairs)
    for p in pairs:
        got = found.where(f"INPUT_TABLE = '{p.a} && {p.b}'").select(*p.keys)
        alone = fnd.orphan_keys(tables[p.a], tables[p.b])
        assert sorted(map(str, map(tuple, got.selectExpr(*[f"CAST({k} AS DOUBLE) {k}" if left != "STRING" else k for k in p.keys]).collect()))) \
            == sorted(map(str, map(tuple, alone.selectExpr(*[f"CAST({k} AS DOUBLE) {k}" if left != "STRING" else k for k in p.keys]).collect())))


def test_seasonal_weights_move_volume_and_keep_totals(spark):
    # Made-up sales: Mondays of January sell 30, its Saturdays 10; a repeat, a null and a return don't count.
    sales = spark.createDataFrame(
        [(1, D(2024, 1, 1), 20.0), (2, D(2024, 1, 1), 10.0), (2, D(2024, 1, 1), 10.0), (1, D(2024, 1, 8), 30.0),
         (1, D(2023, 1, 7), 10.0), (1, D(2024, 1, 9), -5.0), (1, None, 9.0), (1, D(2024, 1, 3), float("nan"))],
        "PRODUCT_ID BIGINT, PERIOD_DT DATE, SALES_QTY DOUBLE")
    weights = dis.seasonal_day_weights(sales, "PERIOD_DT", "SALES_QTY")
    assert sorted(map(tuple, weights.collect())) == [(1, 2, 30.0), (1, 7, 10.0)]
    weight = dis.running_weight(weights, D(2025, 1, 1), D(2025, 3, 31))
    rows = forecast_rows(spark, [(D(2025, 1, 1), D(2025, 1, 7), 80.0), (D(2025, 1, 8), D(2025, 1, 17), -7.0),
                                 (D(2025, 2, 1), D(2025, 2, 7), 14.0), (D(2025, 1, 6), D(2025, 1, 12), 3.0)])
    found = dis.disaggregate(rows, "W.2", weight=weight).select("PERIOD_DT", "VF_FORECAST_VALUE").collect()
    assert sorted((d.day, d.month, v) for d, v in found) == [
        (1, 1, 20.0), (1, 2, 4.0), (3, 2, 10.0), (6, 1, 3.0), (6, 1, 60.0), (8, 1, pytest.approx(-1.75)), (13, 1, pytest.approx(-5.25))]


def test_equal_weights_give_the_plain_split(spark, sf001):
    from planprep.sources.tables import TableSet
    from tests.conftest import assert_same_rows, spark_rows

    forecast = TableSet(spark, sf001).read("agg_hyb_fcst")
    first, last = forecast.where(dis.valid_interval()).agg(F.min("PERIOD_DT"), F.max("PERIOD_END_DT")).first()
    days = spark.range((last - first).days + 1).select(F.expr(f"date_add(DATE '{first}', CAST(id AS INT))").alias("DAY"),
                                                       F.lit(2.0).alias("WEIGHT"))
    found = dis.disaggregate(forecast, "W.2", weight=dis.running_weight(days, first, last))
    assert_same_rows(found, spark_rows(dis.disaggregate(forecast, "W.2")))


def test_impossible_seconds_are_no_stamp(spark):
    from planprep.functions.text import parse_stamp

    df = spark.createDataFrame([("01JAN2024:10:00:60",), ("01JAN2024:10:60:00",), ("01JAN2024:10:00:59",)], "t STRING")
    assert [r[0] is None for r in df.select(parse_stamp(F.col("t"))).collect()] == [True, True, False]
