"""Streaming forms of the checks and the forecast split.

Stateless checks (value range, the forecast split) run unchanged on a
streaming frame and append to a file sink, which the checkpoint makes
exactly-once.  Stateful ones are streaming aggregations that keep their
state in Spark's state store (counts, first stamps, sets of days, key
presence masks), all evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ("PRODUCT_ID", "LOCATION_ID")
PERIOD_COUNTS_SCHEMA = "PRODUCT_ID BIGINT, LOCATION_ID BIGINT, PERIOD_COUNT BIGINT, ROW_COUNT BIGINT"


def orphan_ids(stream: DataFrame, dimension: DataFrame, key: str = "PRODUCT_ID",
               stamp: str = "MODIFIED_DTTM") -> DataFrame:
    """Running count and first stamp of stream ids missing from a dimension.

    Rows are counted per id, partly before the shuffle, and only the counts
    meet a large dimension, so no task gets all rows of a frequent id.  Where
    the dimension can be broadcast, Spark drops known ids before counting.
    """
    known = dimension.select(key).where(F.col(key).isNotNull()).distinct()
    counts = (stream.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("ROW_COUNT"), F.min(stamp).alias("FIRST_MODIFIED_DTTM")))
    return counts.join(known, key, "left_anti")


def period_counts(stream: DataFrame, date: str = "PERIOD_DT") -> DataFrame:
    """Per (product, location) with both set: rows and distinct non-null days.

    A streaming aggregation whose state per series is its row count and its
    set of distinct days (bounded by the calendar, not by the rows; partial
    sets are merged before the shuffle).  Late rows are counted whenever they
    arrive.  Output mode ``update``: a series' row carries its full counts.
    """
    series = (stream.where(F.col("PRODUCT_ID").isNotNull() & F.col("LOCATION_ID").isNotNull())
              .groupBy(*SERIES)
              .agg(F.count(F.lit(1)).alias("ROW_COUNT"), F.collect_set(F.col(date)).alias("__days")))
    return series.select(*SERIES, F.size("__days").cast("long").alias("PERIOD_COUNT"), "ROW_COUNT")
