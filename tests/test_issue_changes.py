"""Issues that come and go between two runs of the checks."""

import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from planprep.jobs import quality, sql_text
from planprep.operators.issues import first_issues, issue_changes, issue_samples
from planprep.sources.tables import load_csv
from tests.conftest import Rows, assert_same_rows, duck, normalized, spark_rows


def test_late_loads_change_the_issues_that_two_full_runs_tell_apart(spark, sf001, tmp_path):
    for name in os.listdir(sf001):
        if name != "in_sell_out.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    duckdb.sql(f"""SET TimeZone = 'UTC'; COPY (SELECT * FROM '{sf001}/in_sell_out.parquet'
                   WHERE MODIFIED_DTTM < TIMESTAMPTZ '2024-07-01 00:00:00+00') TO '{tmp_path}/in_sell_out.parquet'""")
    runs = [duck(folder, sql_text("dq_demo_suite")) for folder in (str(tmp_path), sf001)]
    columns = runs[1].columns
    before, after = (Counter(normalized(run, columns)) for run in runs)
    expected = [(*k, (1, "resolved"), (1, str(n))) for k, n in before.items() if k not in after]
    expected += [(*k, (1, "new"), (1, str(n))) for k, n in after.items() if k not in before]
    got = normalized(spark_rows(quality.dq_issue_changes(spark, sf001)), [*columns, "STATUS", "ISSUE_COUNT"])
    assert expected and sorted(got) == sorted(expected)


def test_swapped_runs_swap_the_statuses(spark, sf001):
    issues = quality.demo_issues(spark, sf001).where("WARNING_TYPE = 'val_range' OR PRODUCT_LVL_ID % 2 = 0").cache()
    fewer = issues.where("PRODUCT_LVL_ID % 3 = 0")
    there, back = issue_changes(fewer, issues), issue_changes(issues, fewer)
    assert {r[0] for r in there.select("STATUS").distinct().collect()} == {"new"}
    swapped = back.withColumn("STATUS", F.when(F.col("STATUS") == "resolved", "new").otherwise("resolved"))
    assert there.exceptAll(swapped).isEmpty() and swapped.exceptAll(there).isEmpty()
    assert issue_changes(issues, issues).isEmpty()


def test_csv_deliveries_with_different_headers_load_into_one_table(spark, tmp_path):
    # Both deliveries are made up for the test, with a deliberately bad cell.
    (tmp_path / "a.csv").write_text("ID,QTY,DT\n1,2.5,2024-01-01\n2,n/a,2024-01-02\n")
    (tmp_path / "b.csv").write_text("dt,id\n2024-01-03,3\n,\n")
    schema = spark.createDataFrame([], "ID BIGINT, QTY DOUBLE, DT DATE").schema
    report = load_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], schema, str(tmp_path / "out"))
    loaded = normalized(spark_rows(spark.read.parquet(str(tmp_path / "out"))), ["ID", "QTY", "DT"])
    wanted = Rows(["ID", "QTY", "DT"], [(1, 2.5, "2024-01-01"), (2, None, "2024-01-02"), (3, None, "2024-01-03"), (None,) * 3])
    assert sorted(loaded) == sorted(normalized(wanted, wanted.columns))
    found = {(os.path.basename(r.PATH), r.COLUMN_NAME): (r.IN_FILE, r.UNREADABLE) for r in report.collect()}
    assert found["a.csv", "QTY"] == (True, 1) and found["b.csv", "QTY"] == (False, 0) and found["a.csv", "ID"] == (True, 0)


def test_changes_of_all_rule_kinds_equal_those_of_two_runs(spark, sf001):
    from planprep.plans.configs import standard_rules
    from planprep.plans.suite import run_suite, suite_changes
    from planprep.sources.tables import TableSet

    late = "PERIOD_DT >= DATE '2024-03-01'"
    earlier = TableSet(spark, sf001, where={"in_sales": f"NOT ({late})"})
    tables = TableSet(spark, sf001)
    found = suite_changes(spark, tables, standard_rules(), "in_sales", late)
    previous, current = (run_suite(spark, t, standard_rules()).issues for t in (earlier, tables))
    expected = spark_rows(issue_changes(previous, current))
    assert {r[expected.columns.index("STATUS")] for r in expected.rows} == {"new", "resolved"}
    assert_same_rows(found, expected)


def test_rules_without_the_changed_table_do_not_run(spark, sf001):
    plan = quality.dq_issue_changes(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "PROMO_PRICE" not in plan


def test_changes_with_keys_that_issues_do_not_show_equal_those_of_two_runs(spark, sf001):
    from planprep.plans.suite import CROSS, Rule, run_suite, suite_changes
    from planprep.sources.tables import TableSet

    late = "PERIOD_DT >= DATE '2024-03-01'"
    rules = [Rule(CROSS, "in_sell_out", other_table="in_promo"), Rule(CROSS, "in_promo", other_table="in_sell_out")]
    earlier, tables = TableSet(spark, sf001, where={"in_sell_out": f"NOT ({late})"}), TableSet(spark, sf001)
    previous, current = (run_suite(spark, t, rules).issues for t in (earlier, tables))
    assert_same_rows(suite_changes(spark, tables, rules, "in_sell_out", late), spark_rows(issue_changes(previous, current)))


def test_changes_are_found_without_sorting_all_issues(spark, sf001):
    plan = quality.dq_issue_changes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_samples_sort_a_few_issues_of_each_batch(spark, sf001):
    issues = quality.demo_issues(spark, sf001)
    for found in (issue_samples(issues), first_issues(issues)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Sort [" in plan and "Sort [" not in plan[plan.index("MapInArrow"):]
