"""Suites, rule tables, exports and estimates against their parts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from planprep.jobs import quality, sql_text
from planprep.operators.issues import canonical_issues
from planprep.plans.configs import rules_from_parameters
from planprep.plans.suite import Rule, run_suite, validate
from planprep.sources.schemas import issue_schema
from planprep.sources.tables import TableSet, ensure_tables, read_csv, write_csv
from tests.conftest import Rows, assert_same_rows, duck, spark_rows

LEVELS = {"PRODUCT": 8, "LOCATION": 6, "CUSTOMER": 6, "DISTR_CHANNEL": 2}


def test_rule_table_run_is_the_union_of_its_rules(spark, sf001):
    parts = [quality.value_range_price(spark, sf001), quality.value_range_promo_price(spark, sf001),
             quality.value_range_sales(spark, sf001), quality.value_range_stock(spark, sf001),
             quality.fnd.value_range(TableSet(spark, sf001).read("in_sell_out"), "in_sell_out", ["ORDER_QTY"], 0),
             quality.cross_consistency_demo(spark, sf001),
             quality.time_cross_consistency_sales_sell_out(spark, sf001)]
    expected = None
    for p in parts:
        c = canonical_issues(p, LEVELS)
        expected = c if expected is None else expected.unionByName(c)
    assert_same_rows(quality.dq_rule_table_run(spark, sf001), spark_rows(expected))


def test_weekly_issue_dates_are_mondays(spark, sf001):
    weekly = quality.canonical_issues_weekly(spark, sf001)
    days = {r[0] for r in weekly.select(F.dayofweek("PERIOD_DT")).where("PERIOD_DT IS NOT NULL").distinct().collect()}
    assert days == {2}
    assert weekly.count() == quality.rule_table_issues(spark, sf001).count()


def test_rule_statuses(spark, sf01):
    got = {r.CHECK_ID: r.STATUS for r in quality.dq_rule_status(spark, sf01).collect()}
    assert got[6] == "error"          # a table that does not exist
    assert got[7] == "skipped"        # a column that does not exist
    assert all(s == "ok" for k, s in got.items() if k not in (6, 7))
    assert len(got) == 15


def test_parameter_rows_are_trimmed_and_deduplicated(spark):
    params = spark.createDataFrame(
        [(1, "val_range", "c1", "in_price", "column", "PRICE"), (1, "val_range", "c1", "in_price", "threshold", " 5"),
         (1, "val_range", "c1", "in_price", "threshold", " 5"), (2, "val_range", "c2", "in_price", "column", "x")],
        "check_id BIGINT, check_name STRING, client STRING, input_table STRING, var_name STRING, var_value STRING")
    rules = rules_from_parameters(params, "c1")
    assert rules == [Rule("val_range", "in_price", column="PRICE", threshold=5.0, check_id=1)]


def test_suite_isolates_bad_rules(spark, sf01):
    tables = TableSet(spark, sf01)
    rules = [Rule("val_range", "in_nowhere", column="X", threshold=0),
             Rule("val_range", "in_price", column="NOT_A_COLUMN", threshold=0),
             Rule("val_range", "in_price", column="price", threshold=0)]
    result = run_suite(spark, tables, rules)
    assert [s.status for s in result.statuses] == ["error", "skipped", "ok"]
    assert result.issues.count() == quality.value_range_price(spark, sf01).count() > 0
    assert validate(Rule("cross_consistency", "in_sales", other_table="in_customer", keys=("CUSTOMER_ID",)),
                    tables)[0].status == "skipped"


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up findings whose text holds the characters CSV must quote.
    rows = [(1, None, 3, None, 8, 6, 6, 2, dt.date(2024, 1, 31), "c,1", 'a "quoted" table', 0.1 + 0.2,
             "val_range", "line one\nline two, with comma"),
            (None, 2, None, 4, 8, 6, 6, 2, None, None, "t", -1e-300, None, "x")]
    df = spark.createDataFrame(rows, issue_schema())
    path = os.path.join(tempfile.mkdtemp(prefix="planprep-csv-"), "issues")
    write_csv(df, path)
    back = read_csv(spark, path, issue_schema())
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert quality.multiset_difference(df, back) == 0


def test_csv_export_job_matches_the_suite(spark, sf001):
    assert_same_rows(quality.issue_csv_export(spark, sf001), duck(sf001, sql_text("dq_demo_suite")))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_estimates_are_close(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    exact = {r.INPUT_TABLE: r for r in quality.missing_share_sales_sell_out(spark, folder).collect()}
    for r in quality.approx_missing_share(spark, folder).collect():
        e = exact[r.INPUT_TABLE]
        assert abs(r.APPROX_TOTAL_KEYS - e.TOTAL_KEYS) <= 0.1 * e.TOTAL_KEYS
        assert abs(r.APPROX_GAP_KEYS - e.GAP_KEYS) <= 0.1 * e.GAP_KEYS
        assert abs(r.APPROX_MISSING_PCT - e.MISSING_PCT) <= 0.1 * e.MISSING_PCT
    exact_keys = duck(folder, """
        SELECT 'in_sales' AS t, count(*) FROM (SELECT DISTINCT PRODUCT_ID, LOCATION_ID, PERIOD_DT FROM in_sales)
        UNION ALL SELECT 'in_stock', count(*) FROM (SELECT DISTINCT PRODUCT_ID, LOCATION_ID, PERIOD_START_DT FROM in_stock)
        UNION ALL SELECT 'in_sell_out', count(*) FROM (SELECT DISTINCT PRODUCT_ID, LOCATION_ID, PERIOD_DT FROM in_sell_out)""")
    truth = dict(exact_keys.rows)
    for r in quality.approx_distinct_keys(spark, folder).collect():
        assert abs(r.APPROX_KEYS - truth[r.TABLE_NAME]) <= 0.05 * truth[r.TABLE_NAME]


def test_rows_helper_reads_far_future_stamps(spark):
    assert Rows(["a"], [(dt.datetime(5999, 1, 1),)]).rows[0][0].year == 5999


def test_missing_tables_are_created_with_declared_schemas(spark, sf001):
    import shutil

    from planprep.sources.schemas import schema_of

    folder = tempfile.mkdtemp(prefix="planprep-ensure-")
    shutil.copy(os.path.join(sf001, "in_sales.parquet"), os.path.join(folder, "in_sales.parquet"))
    tables = TableSet(spark, folder)
    first = {r.TABLE_NAME: r.EXISTED
             for r in ensure_tables(tables, ["in_sales", "in_sell_in", "in_product_life"]).collect()}
    assert first == {"in_sales": True, "in_sell_in": False, "in_product_life": False}
    created = tables.read("in_sell_in")
    assert created.count() == 0 and created.schema == schema_of("in_sell_in")
    again = TableSet(spark, folder)
    assert all(r.EXISTED for r in ensure_tables(again, ["in_sell_in", "in_product_life"]).collect())


def test_strict_suite_raises_on_a_bad_rule(spark, sf001):
    from planprep.plans.suite import RuleError
    with pytest.raises(RuleError):
        run_suite(spark, TableSet(spark, sf001), [Rule("val_range", "in_nowhere", column="X", threshold=0)],
                  strict=True)


def test_headed_csv_tables_feed_the_checks(spark, sf001):
    folder = tempfile.mkdtemp(prefix="planprep-csvtables-")
    parquet = TableSet(spark, sf001)
    for name in ("in_price", "in_sell_out"):
        write_csv(parquet.read(name), os.path.join(folder, f"{name}.csv"))
    csv = TableSet(spark, folder, format="csv")
    got = quality.fnd.cross_consistency_pair(csv.read("in_sell_out"), csv.read("in_price"), "in_sell_out",
                                            "in_price")
    assert dict(csv.read("in_sell_out").dtypes)["PERIOD_DT"] == "date"
    assert_same_rows(got.select("PRODUCT_ID", "LOCATION_ID", "CUSTOMER_ID", "DISTR_CHANNEL_ID", "INPUT_TABLE",
                                "WARNING_TYPE", "WARNING"),
                     duck(sf001, sql_text("orphan_keys_sell_out_price")))


def test_rare_id_bound_can_differ_from_the_share(spark):
    a = spark.createDataFrame([(1, dt.date(2020, 1, d)) for d in range(1, 5)], "PRODUCT_ID BIGINT, PERIOD_DT DATE")
    found = quality.fnd.time_cross_consistency(a, a, "a", "b", 2, min_periods=4)
    assert [r.WARNING for r in found.collect()] == ["ID appears in 4 or fewer time periods in a"]


def test_a_column_stored_with_another_type_is_cast(spark):
    folder = tempfile.mkdtemp(prefix="planprep-types-")
    # Made-up price rows whose customer id was stored as a double.
    spark.createDataFrame([(1, 2, 3.0, None, dt.date(2024, 1, 1), None, -1.0, 1)],
                          "PRODUCT_ID BIGINT, LOCATION_ID BIGINT, CUSTOMER_ID DOUBLE, DISTR_CHANNEL_ID BIGINT, "
                          "PERIOD_START_DT DATE, PERIOD_END_DT DATE, PRICE DOUBLE, PRICE_TYPE INT") \
        .write.parquet(os.path.join(folder, "in_price.parquet"))
    df = TableSet(spark, folder).read("in_price")
    assert dict(df.dtypes)["CUSTOMER_ID"] == "bigint" and df.first().CUSTOMER_ID == 3


def test_reverse_time_rules_with_different_thresholds(spark, sf001):
    got = quality.rule_table_issues(spark, sf001, "lakeside_retail").where("WARNING_TYPE = 'time_cross_consistency'")
    t = TableSet(spark, sf001)
    cols = ["PRODUCT_ID", "LOCATION_ID", "PERIOD_DT"]
    sales, sell_out = t.read("in_sales").select(*cols), t.read("in_sell_out").select(*cols)
    expected = canonical_issues(quality.fnd.time_cross_consistency(sales, sell_out, "in_sales", "in_sell_out", 5),
                                LEVELS).unionByName(
        canonical_issues(quality.fnd.time_cross_consistency(sell_out, sales, "in_sell_out", "in_sales", 2), LEVELS))
    assert_same_rows(got, spark_rows(expected))


def test_conflicting_parameter_rows_are_skipped(spark, sf001):
    params = spark.createDataFrame(
        [(3, "val_range", "c", "in_sales", "column", "SALES_QTY"), (3, "val_range", "c", "in_sales", "threshold", "0"),
         (3, "val_range", "c", "in_sell_out", "column", "ORDER_QTY")],
        "check_id BIGINT, check_name STRING, client STRING, input_table STRING, var_name STRING, var_value STRING")
    (rule,) = rules_from_parameters(params, "c")
    assert rule.problem and validate(rule, TableSet(spark, sf001))[0].status == "skipped"
