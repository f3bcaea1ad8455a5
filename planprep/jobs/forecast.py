"""Forecast jobs over the interval forecast table ``agg_hyb_fcst``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from planprep.functions.periods import CALENDAR_LEVELS, period_end, period_start
from planprep.operators import disaggregate as dis
from planprep.operators.allocation import sales_weights, share_among_members
from planprep.operators.life_cycle import apply_life_cycle, life_cycle_steps
from planprep.operators.upsert import latest_versions, visible
from planprep.session import run_folder
from planprep.sources.schemas import schema_of
from planprep.sources.tables import TableSet

log = logging.getLogger(__name__)

FORECAST = "agg_hyb_fcst"
SERIES_KEYS = ("PRODUCT_LVL_ID6", "LOCATION_LVL_ID6", "CUSTOMER_LVL_ID4", "DISTR_CHANNEL_LVL_ID2",
               "SEGMENT_NAME", "DEMAND_TYPE", "ASSORTMENT_TYPE")


def _forecast(spark: SparkSession, folder: str) -> DataFrame:
    return TableSet(spark, folder).read(FORECAST)


def check_forecast_schema(df: DataFrame) -> None:
    """Raise unless the table has every forecast column and date bounds."""
    required = schema_of(FORECAST).fieldNames()
    missing = [c for c in required if c not in df.columns]
    types = dict(df.dtypes)
    if missing:
        raise ValueError(f"forecast table lacks columns {missing}")
    for c in (dis.START, dis.END):
        if types[c] != "date":
            raise TypeError(f"forecast column {c} is {types[c]}, expected date")


def _split_job(spark: SparkSession, folder: str, level: str) -> DataFrame:
    df = _forecast(spark, folder)
    check_forecast_schema(df)
    return dis.disaggregate(df, level)


def forecast_disaggregate_week_monday(spark: SparkSession, folder: str) -> DataFrame:
    """Split forecasts into Monday-start weeks and write the weekly table.

    Checks the schema, counts the rows it has to reject (null or inverted
    interval), writes ``acc_agg_hybrid_forecast`` below a fresh run folder and
    returns the written table.
    """
    df = _forecast(spark, folder)
    check_forecast_schema(df)
    # The input and rejected counts are observed while the split is written:
    # one pass over the forecast, no separate counting job.
    seen = Observation("forecast_split")
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows_in"),
                         F.count_if(~F.coalesce(dis.valid_interval(), F.lit(False))).alias("rejected"))
    out = f"{run_folder(spark, 'forecast_week_monday')}/acc_agg_hybrid_forecast"
    dis.disaggregate(counted, "W.2").write.parquet(out)
    metrics = seen.get
    log.info("forecast split to W.2: %d input rows, %d rejected", metrics["rows_in"], metrics["rejected"])
    return spark.read.parquet(out)


def forecast_disaggregate_day(spark: SparkSession, folder: str) -> DataFrame:
    """Split forecasts into single days, sharing measures equally per day."""
    return _split_job(spark, folder, "D")


def forecast_disaggregate_week(spark: SparkSession, folder: str) -> DataFrame:
    """Split forecasts into Sunday-start weeks."""
    return _split_job(spark, folder, "W")


def forecast_disaggregate_month(spark: SparkSession, folder: str) -> DataFrame:
    """Split forecasts into calendar months."""
    return _split_job(spark, folder, "M")


def forecast_disaggregate_seasonal(spark: SparkSession, folder: str) -> DataFrame:
    """Split forecasts into Monday-start weeks by each day's usual share of
    sales: the average of its month and weekday."""
    df = _forecast(spark, folder)
    check_forecast_schema(df)
    first, last = df.where(dis.valid_interval()).agg(F.min(dis.START), F.max(dis.END)).first()
    if first is None:
        return dis.disaggregate(df, "W.2")
    weights = dis.seasonal_day_weights(TableSet(spark, folder).read("in_sales"), "PERIOD_DT", "SALES_QTY")
    return dis.disaggregate(df, "W.2", weight=dis.running_weight(weights, first, last))


def forecast_disaggregate_all_week_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly split for each of the seven week-start days, tagged by level
    (one scan, one narrow stage)."""
    df = _forecast(spark, folder)
    check_forecast_schema(df)
    return dis.disaggregate_all_week_starts(df, range(1, 8))


def forecast_disaggregate_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The Monday-week split ordered by series keys and period, nulls last."""
    return dis.sort_forecast(_split_job(spark, folder, "W.2"))


def _boundary_dates(df: DataFrame) -> DataFrame:
    dates = df.select(F.col(dis.START).alias("DT")).unionByName(df.select(F.col(dis.END).alias("DT")))
    return dates.where(F.col("DT").isNotNull()).distinct()


def _calendar(spark: SparkSession, folder: str, fn, name: str) -> DataFrame:
    dates = _boundary_dates(_forecast(spark, folder))
    levels = F.array(*[F.struct(F.lit(lv).alias("TIME_LVL"), fn(F.col("DT"), lv).alias(name))
                       for lv in CALENDAR_LEVELS])
    return dates.select("DT", F.inline(levels))


def period_start_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every forecast boundary date labelled with its period start per level."""
    return _calendar(spark, folder, period_start, "PERIOD_START")


def period_end_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every forecast boundary date labelled with its period end per level."""
    return _calendar(spark, folder, period_end, "PERIOD_END")


def granularity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every forecast row already lies in one period, per level."""
    return dis.granularity_report(_forecast(spark, folder), ["D", "W", "W.2", "M"])


def split_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Monday-week pieces of each valid interval beside the original row."""
    return dis.split_intervals(_forecast(spark, folder), "W.2")


def prorate_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-month pieces with each measure scaled by its share of days."""
    return dis.prorate_measures(dis.split_intervals(_forecast(spark, folder), "M"))


def conservation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and measure: does the Monday-week split sum back?"""
    df = _forecast(spark, folder)
    return dis.conservation_audit(df, dis.disaggregate(df, "W.2"), SERIES_KEYS)


def split_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the Monday-week split."""
    df = _forecast(spark, folder)
    return dis.split_profile(df, dis.disaggregate(df, "W.2"), schema_of(FORECAST).fieldNames())


def forecast_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows whose interval cannot be split and return them."""
    out = f"{run_folder(spark, 'forecast_rejected')}/quarantine"
    dis.rejected_rows(_forecast(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


# Life-cycle tables and how they attach to the forecast's hierarchy columns:
# table -> (forecast column, entity id column, successor column).
LIFE_CYCLES = {
    "in_product_life": ("PRODUCT_LVL_ID6", "PRODUCT_ID", "PRODUCT_SUCCESSOR_ID"),
    "in_location_life": ("LOCATION_LVL_ID6", "LOCATION_ID", "LOCATION_SUCCESSOR_ID"),
    "in_customer_life": ("CUSTOMER_LVL_ID4", "CUSTOMER_ID", "CUSTOMER_SUCCESSOR_ID"),
}


def life_cycle_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """The Monday-week split with product, location and customer life cycles
    applied in that order (successor shares move volume, closures drop it).

    A dimension without a life-cycle table in the folder passes through.
    """
    tables = TableSet(spark, folder)
    out = _split_job(spark, folder, "W.2")
    for life, entity, life_entity, successor in life_cycle_steps(tables, LIFE_CYCLES):
        out = apply_life_cycle(out, life, entity, life_entity, successor)
    return out


def weekly_forecast_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast per product line (level-4 node), location and Monday week.

    Level-6 nodes with no line, or with several, are logged; their volume
    stays under the null line, so totals are those of all valid forecasts.
    """
    lines = (TableSet(spark, folder).read("in_product").groupBy("PRODUCT_LVL_ID6")
             .agg(F.min("PRODUCT_LVL_ID4").alias("PRODUCT_LVL_ID4"), F.max("PRODUCT_LVL_ID4").alias("last"))
             .withColumn("PRODUCT_LVL_ID4", F.expr("IF(PRODUCT_LVL_ID4 = last, PRODUCT_LVL_ID4, NULL)")).drop("last"))
    forecast = _forecast(spark, folder)
    unplaced = (forecast.select("PRODUCT_LVL_ID6").distinct().join(lines, "PRODUCT_LVL_ID6", "left")
                .where("PRODUCT_LVL_ID4 IS NULL").count())
    log.info("%d forecast nodes have no single product line", unplaced)
    # Sums per node come first: a line's many rows shrink before the join.
    keys = ["LOCATION_LVL_ID6", "WEEK_START_DT"]
    sums = lambda: [F.sum(c).alias(c) for c in dis.FORECAST_MEASURES]
    weeks = (dis.disaggregate(forecast, "W.2")
             .withColumn("WEEK_START_DT", F.date_trunc("week", "PERIOD_DT").cast("date"))
             .groupBy("PRODUCT_LVL_ID6", *keys).agg(*sums()))
    return weeks.join(lines, "PRODUCT_LVL_ID6", "left").groupBy("PRODUCT_LVL_ID4", *keys).agg(*sums())


def forecast_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The Monday-week forecast of each level-6 node, shared among its products
    by their sales at the forecast's location."""
    tables = TableSet(spark, folder)
    weights = sales_weights(tables.read("in_sales"), ["PRODUCT_ID", "LOCATION_ID"], "SALES_QTY")
    return share_among_members(_split_job(spark, folder, "W.2"), tables.read("in_product"),
                               weights.withColumnRenamed("LOCATION_ID", "LOCATION_LVL_ID6"), "PRODUCT_LVL_ID6",
                               "PRODUCT_ID", "LOCATION_LVL_ID6", dis.FORECAST_MEASURES)


def forecast_vs_last_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's forecast per level-6 node and location beside the order
    quantity of the same month a year earlier, to find implausible forecasts.

    Both sides are summed up first and meet in one grouped union, so a month
    that only one side has stays.
    """
    tables = TableSet(spark, folder)
    keys = ["PRODUCT_LVL_ID6", "LOCATION_LVL_ID6", "MONTH_DT"]
    forecast = (_split_job(spark, folder, "M").withColumn("MONTH_DT", F.trunc("PERIOD_DT", "MM"))
                .groupBy(*keys).agg(*[F.sum(m).alias(m) for m in dis.FORECAST_MEASURES]))
    nodes = tables.read("in_product").select("PRODUCT_ID", "PRODUCT_LVL_ID6").distinct()
    history = (visible(latest_versions(tables.read("in_sell_out"))).where("PERIOD_DT IS NOT NULL")
               .groupBy("PRODUCT_ID", F.col("LOCATION_ID").alias("LOCATION_LVL_ID6"),
                        F.add_months(F.trunc("PERIOD_DT", "MM"), 12).alias("MONTH_DT"))
               .agg(F.sum("ORDER_QTY").alias("LAST_YEAR_QTY"))
               .join(nodes, "PRODUCT_ID").drop("PRODUCT_ID")
               .join(forecast.select("MONTH_DT").distinct(), "MONTH_DT", "left_semi"))
    both = forecast.unionByName(history, allowMissingColumns=True)
    columns = [*dis.FORECAST_MEASURES, "LAST_YEAR_QTY"]
    return (both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])
            .withColumn("RATIO", F.try_divide("HYBRID_FORECAST_VALUE", "LAST_YEAR_QTY")))
