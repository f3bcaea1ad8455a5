"""A third of the rows on one key: results stay whole and exact."""

import datetime as dt

from planprep.operators import findings as fnd

D = dt.date


def test_hot_key_checks_are_exact(spark):
    n = 30000
    hot = spark.range(n // 3).selectExpr("1 AS PRODUCT_ID", "1 AS LOCATION_ID",
                                         "date_add(DATE'2022-01-01', CAST(id % 400 AS INT)) AS PERIOD_DT")
    cold = spark.range(n).selectExpr("id + 2 AS PRODUCT_ID", "id % 7 AS LOCATION_ID",
                                     "date_add(DATE'2022-01-01', CAST(id % 3 AS INT)) AS PERIOD_DT")
    sales = hot.unionByName(cold).repartition(8)
    stock = sales.where("PRODUCT_ID % 5 <> 0 AND (PRODUCT_ID <> 1 OR PERIOD_DT < DATE'2022-06-01')")
    gaps = fnd.time_gaps(sales, stock, ["PRODUCT_ID", "LOCATION_ID", "PERIOD_DT"])
    expected = sales.distinct().exceptAll(stock.distinct())
    assert gaps.count() == expected.count()
    assert gaps.where("PRODUCT_ID = 1").count() == 400 - 151
    rare = fnd.rare_keys(sales, ["PRODUCT_ID", "LOCATION_ID"], "PERIOD_DT", 2)
    assert rare.where("PRODUCT_ID = 1").count() == 0
    assert rare.count() == n
    prices = spark.createDataFrame([(1, 1, D(2022, 1, 1), D(2022, 3, 31)), (1, 1, D(2022, 3, 1), None)],
                                   "PRODUCT_ID BIGINT, LOCATION_ID BIGINT, S DATE, E DATE")
    uncovered = fnd.uncovered_dates(sales.where("PRODUCT_ID = 1"), prices, ["PRODUCT_ID", "LOCATION_ID"],
                                    "PERIOD_DT", "S", "E")
    assert uncovered.count() == 0
