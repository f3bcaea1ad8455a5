"""Storage that only Spark reaches, rules that don't fit their tables, CSV
files with other headers, and life cycles with scopes and overlaps."""

from datetime import date

import pytest

from planprep.operators.findings import union_all, value_range
from planprep.operators.life_cycle import apply_life_cycle
from planprep.plans.suite import VAL_RANGE, Rule, run_suite
from planprep.sources.schemas import schema_of
from planprep.sources.tables import TableSet, read_csv


@pytest.fixture
def mounted(spark, tmp_path):
    """A folder under a path that the driver's own disk doesn't have, which
    also is the default file system."""
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    before = settings.get("fs.defaultFS")
    settings.set("fs.viewfs.mounttable.shared.link./data", f"file://{tmp_path}")
    settings.set("fs.defaultFS", "viewfs://shared/")
    yield "/data"
    settings.set("fs.defaultFS", before)


def test_rules_on_text_and_date_columns_stop_no_other(spark, sf001):
    rules = [Rule(VAL_RANGE, "in_promo", column="PERIOD_START_DT", threshold=0),
             Rule(VAL_RANGE, "in_price", column="PERIOD_START_DT", threshold=0),
             Rule(VAL_RANGE, "in_sell_out", column="ORDER_QTY", threshold=0),
             Rule(VAL_RANGE, "in_sell_out", column="ORDER_QTY")]
    once = run_suite(spark, TableSet(spark, sf001), rules)
    assert [s.status for s in once.statuses] == ["skipped", "skipped", "ok", "ok"]
    twice = run_suite(spark, TableSet(spark, sf001), [*rules, rules[2]])
    assert once.issues.count() > 0 and twice.issues.count() == 2 * once.issues.count()


def test_findings_of_unlike_types_append(spark):
    price = spark.createDataFrame([(1, date(2024, 1, 1), -1.0)], "PRODUCT_ID BIGINT, PERIOD_START_DT DATE, PRICE DOUBLE")
    promo = spark.createDataFrame([(1, "01-Jan-24", -2.0)], "PRODUCT_ID INT, PERIOD_START_DT STRING, PROMO_PRICE DOUBLE")
    both = union_all([value_range(price, "in_price", ["PRICE"]), value_range(promo, "in_promo", ["PROMO_PRICE"])])
    assert sorted(r.PERIOD_START_DT for r in both.collect()) == ["01-Jan-24", "2024-01-01"]
    assert dict(both.dtypes)["PRODUCT_ID"] == "bigint"


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "in_sales.csv").write_text("sales_qty,LOCATION_ID,PRODUCT_ID\n1.5,20,10\nn/a,21,11\n")
    found = read_csv(spark, f"file://{tmp_path}/in_sales.csv", schema_of("in_sales"))
    assert found.schema.names == schema_of("in_sales").names
    assert sorted((r.PRODUCT_ID, r.LOCATION_ID, r.PERIOD_DT, r.SALES_QTY) for r in found.collect()) \
        == [(10, 20, None, 1.5), (11, 21, None, None)]


def test_life_cycles_respect_type_scope_and_overlap(spark):
    pieces = spark.createDataFrame(
        [(p, loc, date(2025, 3, 3), 12.0) for p in (1, 2, 3, 4) for loc in (7, 8)],
        "PRODUCT_LVL_ID6 BIGINT, LOCATION_LVL_ID6 BIGINT, PERIOD_DT DATE, VF_FORECAST_VALUE DOUBLE")
    since = date(2025, 1, 1)
    life = spark.createDataFrame(
        [(1, None, since, None, None, None, " ACTIVE "),       # changes nothing
         (2, 7, since, None, None, None, "Blocked"),           # closed in location 7 only
         (3, None, since, None, 30, 0.75, "End-of-life"),      # together more than all:
         (3, None, since, None, 30, 0.75, "End-of-life"),      # the repeat counts once
         (3, None, since, None, 31, 0.75, "Blocked"),
         (4, None, since, date(2024, 1, 1), None, None, "Blocked")],  # inverted: never holds
        "PRODUCT_ID BIGINT, LOCATION_LVL_ID BIGINT, PERIOD_START_DT DATE, PERIOD_END_DT DATE,"
        " PRODUCT_SUCCESSOR_ID BIGINT, RELATION_SHARE DOUBLE, PERIOD_TYPE STRING")
    found = apply_life_cycle(pieces, life, "PRODUCT_LVL_ID6", "PRODUCT_ID", "PRODUCT_SUCCESSOR_ID",
                             measures=["VF_FORECAST_VALUE"])
    assert sorted((r[0], r[1], r[3]) for r in found.collect()) == [
        (1, 7, 12.0), (1, 8, 12.0), (2, 8, 12.0), (4, 7, 12.0), (4, 8, 12.0),
        (30, 7, 6.0), (30, 8, 6.0), (31, 7, 6.0), (31, 8, 6.0)]
