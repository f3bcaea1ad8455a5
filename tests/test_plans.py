"""The physical plans stay JVM-side and avoid pairwise joins."""

import pytest

from planprep.jobs import forecast, quality
from planprep.operators import disaggregate as dis
from planprep.sources.tables import TableSet
from planprep.streaming.checks import orphan_ids

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRWISE = ("BroadcastNestedLoopJoin", "CartesianProduct")

BATCH_JOBS = [n for n in dir(quality) + dir(forecast)
              if not n.startswith("_") and n not in {"check_forecast_schema", "demo_issues", "rule_table_issues",
                                                     "multiset_difference", "parameter_run", "sell_out_csv_load"}
              and callable(getattr(quality, n, None) or getattr(forecast, n, None))
              and (getattr(quality, n, None) or getattr(forecast, n)).__module__ in (quality.__name__,
                                                                                     forecast.__name__)]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(BATCH_JOBS)))
def test_no_python_in_any_plan(spark, sf001, name):
    job = getattr(quality, name, None) or getattr(forecast, name)
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


@pytest.mark.parametrize("level", ["D", "W", "W.2", "M"])
def test_split_has_no_exchange(spark, sf001, level):
    df = TableSet(spark, sf001).read("agg_hyb_fcst")
    text = plan(dis.disaggregate(df, level))
    assert "Exchange" not in text and "Generate" in text


@pytest.mark.parametrize("name", ["orphan_keys_sell_out_price", "cross_consistency_standard", "split_profile",
                                  "time_cross_consistency_sales_sell_out", "dq_rule_table_run",
                                  "interval_coverage_sales_price", "time_gaps_sales_stock",
                                  "missing_share_by_key_sales_stock", "sell_out_dimension_orphans"])
def test_no_pairwise_join(spark, sf001, name):
    job = getattr(quality, name, None) or getattr(forecast, name)
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PAIRWISE), text


def test_filters_reach_the_scan(spark, sf001):
    text = plan(quality.value_range_price(spark, sf001))
    assert "PushedFilters: [IsNotNull(PRICE), LessThan(PRICE,0.0)]" in text


def test_cross_consistency_is_one_shuffle_per_suite(spark, sf001):
    text = plan(quality.cross_consistency_standard(spark, sf001))
    assert text.count("Exchange hashpartitioning") == 1, text


def test_cross_consistency_scans_each_table_once(spark, sf001):
    text = plan(quality.cross_consistency_standard(spark, sf001))
    assert text.count("FileScan") == 7, text


def test_orphan_ids_are_counted_before_they_meet_a_large_dimension(spark):
    rows = spark.range(9000).selectExpr("IF(id % 3 = 0, 7, id % 5) AS PRODUCT_ID",
                                        "timestamp_seconds(id) AS MODIFIED_DTTM")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = orphan_ids(rows, spark.range(5).selectExpr("id AS PRODUCT_ID"))
        text = found._jdf.queryExecution().optimizedPlan().toString()
        assert [(r.PRODUCT_ID, r.ROW_COUNT) for r in found.collect()] == [(7, 3000)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert text.index("Join LeftAnti") < text.index("min(MODIFIED_DTTM")  # the tree's root comes first
