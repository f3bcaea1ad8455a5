"""Periods in which the planned prices of one series contradict each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The last day of a price that never ends, as days since 1970.
OPEN = 1 << 30


def price_conflicts(prices: DataFrame, series: Sequence[str], price: str = "PRICE", start: str = "PERIOD_START_DT",
                    end: str = "PERIOD_END_DT") -> DataFrame:
    """The longest runs of days on which at least two different prices hold in
    a series: ``CONFLICT_START_DT``, ``CONFLICT_END_DT`` (null if the run never
    ends), and the ``MIN_PRICE`` and ``MAX_PRICE`` that hold on any of its days.

    A price holds from ``start`` to ``end``, both included; a null end is open.
    Null and NaN prices, null starts and inverted intervals count for nothing.
    Null series keys match each other.

    This is a sweep, not a join of prices with each other.  Rows are first cut
    to one per series, price and start day, and then to one per series and day,
    so the size of a series is bounded by its days, however many rows it has.
    """
    series = list(series)
    held = (prices.where(f"{price} IS NOT NULL AND NOT isnan({price}) AND {start} IS NOT NULL"
                         f" AND ({end} IS NULL OR {start} <= {end})")
            .select(*series, F.col(price).alias("__price"), F.unix_date(start).alias("__first"),
                    F.coalesce(F.unix_date(end), F.lit(OPEN)).alias("__last"))
            .groupBy(*series, "__price", "__first").agg(F.max("__last").alias("__last")))

    # Overlapping intervals of one price become one stretch.
    same = Window.partitionBy(*series, "__price").orderBy("__first")
    reached = F.max("__last").over(same.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (held.withColumn("__new", F.coalesce(F.col("__first") > reached, F.lit(True)).cast("int"))
                 .withColumn("__stretch", F.sum("__new").over(same))
                 .groupBy(*series, "__price", "__stretch")
                 .agg(F.min("__first").alias("__first"), F.max("__last").alias("__last")))
    days = (stretches.selectExpr(*[f"`{c}`" for c in series], f"""inline(filter(array(
                named_struct('__day', __first, '__change', 1, '__price', __price, '__last', __last),
                named_struct('__day', __last + 1, '__change', -1, '__price', NULL, '__last', NULL)),
                x -> x.__day <= {OPEN}))""")
            .groupBy(*series, "__day")
            .agg(F.sum("__change").alias("__change"), F.min("__price").alias("__low"), F.max("__price").alias("__high"),
                 F.max(F.when(F.col("__change") > 0, F.struct("__last", "__price"))).alias("__longest")))

    line = Window.partitionBy(*series).orderBy("__day")
    swept = (days.withColumn("__held", F.sum("__change").over(line))
             .withColumn("__next", F.lead("__day").over(line))
             .withColumn("__earlier", F.max("__longest").over(line.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("__begins", (F.col("__held") > 1) & (F.lag("__held", 1, 0).over(line) < 2))
             .withColumn("__run", F.sum(F.col("__begins").cast("int")).over(line))
             .where("__held > 1"))
    # At most one price holds on the day before a run.  If it holds on, it is
    # the one that lasts longest of all that began earlier.
    carried = F.expr("IF(__begins AND __earlier.__last >= __day, __earlier.__price, NULL)")
    return (swept.groupBy(*series, "__run")
            .agg(F.date_from_unix_date(F.min("__day")).alias("CONFLICT_START_DT"),
                 F.when(F.count_if(F.col("__next").isNull()) == 0, F.date_from_unix_date(F.max("__next") - 1))
                 .alias("CONFLICT_END_DT"),
                 F.min(F.least("__low", carried)).alias("MIN_PRICE"), F.max(F.greatest("__high", carried)).alias("MAX_PRICE"))
            .drop("__run"))
