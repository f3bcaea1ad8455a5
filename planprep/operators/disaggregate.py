"""Forecast disaggregation: cut interval forecasts into calendar periods.

A forecast row holds a measure for an interval ``[PERIOD_DT, PERIOD_END_DT]``
(both ends included).  Splitting it to a finer time level emits one row per
period the interval touches, clipped to the interval, and shares each measure
by the number of days in the piece, so that the pieces of a row sum back to
the row.  Nothing is merged or rolled up: a period that two input intervals
share stays two rows.

The split is a single narrow stage: ``Filter`` (valid intervals), ``Generate``
(one element per period start) and ``Project`` (clip and share).  It needs no
shuffle and no Python, so it scales with the number of input files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planprep.functions.periods import (
    TimeLevel,
    inclusive_days,
    parse_level,
    period_end,
    period_start,
    period_starts_between,
    week_start,
)

FORECAST_MEASURES = ("VF_FORECAST_VALUE", "ML_FORECAST_VALUE", "HYBRID_FORECAST_VALUE")
FORECAST_ATTRIBUTES = ("SEGMENT_NAME", "DEMAND_TYPE", "ASSORTMENT_TYPE")
START, END = "PERIOD_DT", "PERIOD_END_DT"
OUT_START, OUT_END = "OUT_PERIOD_DT", "OUT_PERIOD_END_DT"


def valid_interval(start: str = START, end: str = END) -> Column:
    """True for rows that can be split: both bounds set and start <= end."""
    return F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))


def rejected_rows(df: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Rows whose interval cannot be split: a null bound or start after end."""
    return df.where(~F.coalesce(valid_interval(start, end), F.lit(False)))


def split_intervals(df: DataFrame, level: str | TimeLevel, start: str = START, end: str = END,
                    out_start: str = OUT_START, out_end: str = OUT_END) -> DataFrame:
    """One row per period of ``level`` that each valid interval touches.

    All input columns are kept unchanged; ``out_start``/``out_end`` hold the
    period clipped to the interval.  Invalid intervals are dropped (see
    ``rejected_rows``).
    """
    lvl = parse_level(level)
    bound = "__period_start"
    pieces = (df.where(valid_interval(start, end))
              .withColumn(bound, F.explode(period_starts_between(F.col(start).cast("date"),
                                                                 F.col(end).cast("date"), lvl))))
    return (pieces
            .withColumn(out_start, F.greatest(F.col(start).cast("date"), F.col(bound)))
            .withColumn(out_end, F.least(F.col(end).cast("date"), period_end(F.col(bound), lvl)))
            .drop(bound))


def prorate(value: Column, piece_days: Column, interval_days: Column) -> Column:
    """``value * piece_days / interval_days``; a whole interval keeps ``value`` exactly."""
    return F.when(piece_days == interval_days, value).otherwise(value * piece_days / interval_days)


#: Gives the weight of all days from one date to another, both included.
Weight = Callable[[Column, Column], Column]


def prorate_by_weight(value: Column, piece: tuple[Column, Column], interval: tuple[Column, Column], weight: Weight) -> Column:
    """``value`` times the piece's share of the interval's weight.  If no day of
    the interval has weight, all days weigh the same."""
    days = [F.datediff(end, start) + 1 for start, end in (piece, interval)]
    part, whole = weight(*piece), weight(*interval)
    # Adding zero turns a negative zero into a plain one.
    shared = F.when(whole > 0, value * part / whole + F.lit(0.0)).otherwise(value * days[0] / days[1])
    return F.when(days[0] == days[1], value).otherwise(shared)


def seasonal_day_weights(sales: DataFrame, date: str, quantity: str) -> DataFrame:
    """The average daily sales per ``MONTH`` (1 to 12) and ``WEEKDAY`` (1 for
    Sunday): total quantity by the number of days with sales.

    Quantities that are null, NaN or not above zero don't count, and exact
    repeats of a row count once.  At most 84 rows.
    """
    sold = sales.where(F.col(date).isNotNull() & (F.col(quantity) > 0) & ~F.isnan(quantity)).dropDuplicates()
    days = sold.groupBy(F.col(date).alias("DAY")).agg(F.sum(quantity).alias("QTY"))
    return (days.groupBy(F.month("DAY").alias("MONTH"), F.dayofweek("DAY").alias("WEEKDAY"))
            .agg((F.sum("QTY") / F.count("*")).alias("WEIGHT")))


def running_weight(weights: DataFrame, first: date, last: date) -> Weight:
    """The weight of any interval from ``first`` to ``last``, from
    ``seasonal_day_weights`` or a table of holidays that has a ``WEIGHT`` per
    ``DAY``.  Days that the table lacks weigh nothing.

    The weights are summed up once along the calendar, so an interval costs two
    look-ups, however long it is.  The sums are one value per day of the
    calendar, and reach the tasks as a scalar subquery.
    """
    calendar = weights.sparkSession.range((last - first).days + 1).select(
        "id", F.date_add(F.lit(first), F.col("id").cast("int")).alias("DAY"))
    if "DAY" not in weights.columns:
        calendar = calendar.withColumns({"MONTH": F.month("DAY"), "WEEKDAY": F.dayofweek("DAY")}).drop("DAY")
    keys = [c for c in calendar.columns if c != "id"]
    until = F.sum(F.coalesce("WEIGHT", F.lit(0.0))).over(Window.orderBy("id"))
    sums = calendar.join(weights, keys, "left").select("id", until.alias("until"))
    table = sums.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "until"))), lambda x: x["until"]).alias("sums")).scalar()

    def weight(start: Column, end: Column) -> Column:
        before, through = F.datediff(start, F.lit(first)), F.datediff(end, F.lit(first)) + 1
        return F.get(table, through - 1) - F.coalesce(F.get(table, before - 1), F.lit(0.0))

    return weight


def prorate_measures(pieces: DataFrame, measures: Sequence[str] = FORECAST_MEASURES,
                     start: str = START, end: str = END,
                     out_start: str = OUT_START, out_end: str = OUT_END, weight: Weight | None = None) -> DataFrame:
    """Scale each measure by the piece's share of the interval's days, or of
    their ``weight``."""
    present = [m for m in measures if m in pieces.columns]
    if weight is not None:
        piece, interval = (F.col(out_start), F.col(out_end)), (F.col(start), F.col(end))
        return pieces.withColumns({m: prorate_by_weight(F.col(m), piece, interval, weight) for m in present})
    piece_days = inclusive_days(out_start, out_end)
    interval_days = inclusive_days(start, end)
    return pieces.withColumns({m: prorate(F.col(m), piece_days, interval_days) for m in present})


def disaggregate(df: DataFrame, level: str | TimeLevel, measures: Sequence[str] = FORECAST_MEASURES,
                 start: str = START, end: str = END, weight: Weight | None = None) -> DataFrame:
    """Split forecasts to ``level`` and share measures by day count, or by the
    ``weight`` of the days (see ``running_weight``).

    The output has the input's columns in the input's order; ``start`` and
    ``end`` hold the piece.  A row that already lies in one period yields
    itself.  Rows with a null bound or an inverted interval are dropped; use
    ``rejected_rows`` to keep them aside.
    """
    pieces = prorate_measures(split_intervals(df, level, start, end), measures, start, end, weight=weight)
    return pieces.select(*[
        F.col(OUT_START).alias(c) if c == start else F.col(OUT_END).alias(c) if c == end else F.col(c)
        for c in df.columns
    ])


def forecast_sort_keys(columns: Sequence[str], start: str = START) -> list[str]:
    """Sort keys of a disaggregated forecast: id and attribute columns in
    column order, then the period start."""
    keys = [c for c in columns if "_ID" in c or c in FORECAST_ATTRIBUTES]
    return keys + [start]


def disaggregate_all_week_starts(df: DataFrame, weekdays: Sequence[int] = range(1, 8),
                                 label: str = "TIME_LVL", measures: Sequence[str] = FORECAST_MEASURES,
                                 start: str = START, end: str = END) -> DataFrame:
    """The weekly split for several week-start days in one pass.

    Each valid row is repeated once per weekday ``n`` (tagged ``W.n`` in
    ``label``) and split on that grid: a single scan and a single narrow
    Generate stage instead of one scan per grid.
    """
    n, bound = "__weekday", "__period_start"
    s, e = F.col(start).cast("date"), F.col(end).cast("date")
    tagged = (df.where(valid_interval(start, end))
              .withColumn(n, F.explode(F.array(*[F.lit(int(k)) for k in weekdays]))))
    pieces = tagged.withColumn(bound, F.explode(F.sequence(week_start(s, F.col(n)), e, F.expr("INTERVAL 7 DAYS"))))
    pieces = (pieces.withColumn(OUT_START, F.greatest(s, F.col(bound)))
              .withColumn(OUT_END, F.least(e, F.date_add(F.col(bound), 6))))
    shared = prorate_measures(pieces, measures, start, end)
    return shared.select(F.concat(F.lit("W."), F.col(n).cast("string")).alias(label), *[
        F.col(OUT_START).alias(c) if c == start else F.col(OUT_END).alias(c) if c == end else F.col(c)
        for c in df.columns])


def sort_forecast(df: DataFrame, start: str = START) -> DataFrame:
    """Order a forecast by its series keys and period, nulls last.

    A global sort is a range-partitioning shuffle; request it only when the
    consumer needs ordered files.
    """
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in forecast_sort_keys(df.columns, start)])


def granularity_report(df: DataFrame, levels: Sequence[str], start: str = START,
                       end: str = END) -> DataFrame:
    """Per level, how many rows do not start and end in one period of it.

    A row with a null bound does not fit.  One pass computes every level: the
    per-level counts are partial aggregates combined before the single-row
    exchange.
    """
    aggs = []
    for i, level in enumerate(levels):
        parse_level(level)
        fits = period_start(start, level) == period_start(end, level)
        aggs.append(F.count_if(~F.coalesce(fits, F.lit(False))).alias(f"n{i}"))
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(lv).alias("TIME_LVL"),
                              F.col(f"n{i}").alias("ROWS_NOT_FITTING"))
                     for i, lv in enumerate(levels)])
    return (counts.select(F.inline(rows))
            .withColumn("FITS", F.col("ROWS_NOT_FITTING") == 0))


def conservation_audit(original: DataFrame, split: DataFrame, keys: Sequence[str],
                       measures: Sequence[str] = FORECAST_MEASURES, start: str = START,
                       end: str = END, rel_tol: float = 1e-5, abs_tol: float = 1e-8) -> DataFrame:
    """Check per series and measure that the split sums back to the input.

    Both sides are aggregated by series before they meet (partial aggregation
    runs before the shuffle, so a hot series costs no more than a cold one),
    then the two per-series tables are combined in one grouped union, which
    matches null keys with null keys.
    """
    valid = original.where(valid_interval(start, end))
    sums = [F.sum(m).alias(m) for m in measures]
    orig = valid.groupBy(*keys).agg(*sums).withColumn("__side", F.lit(0))
    out = split.groupBy(*keys).agg(*sums).withColumn("__side", F.lit(1))
    both = orig.unionByName(out)
    per_series = both.groupBy(*keys).agg(
        F.max(F.when(F.col("__side") == 0, 1)).alias("__has_orig"),
        *[F.max(F.when(F.col("__side") == 0, F.col(m))).alias(f"o_{m}") for m in measures],
        *[F.max(F.when(F.col("__side") == 1, F.col(m))).alias(f"s_{m}") for m in measures],
    ).where(F.col("__has_orig") == 1)
    melted = per_series.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(m).alias("MEASURE"), F.col(f"o_{m}").alias("ORIG_SUM"), F.col(f"s_{m}").alias("OUT_SUM"))
        for m in measures])))
    o, s = F.col("ORIG_SUM"), F.col("OUT_SUM")
    conserved = (o.isNull() & s.isNull()) | F.coalesce(
        F.abs(s - o) <= F.lit(abs_tol) + F.lit(rel_tol) * F.abs(o), F.lit(False))
    return melted.withColumn("CONSERVED", conserved)


def split_profile(original: DataFrame, split: DataFrame, required: Sequence[str],
                  start: str = START, end: str = END) -> DataFrame:
    """One-row profile of a split: schema check, rows in/rejected/out,
    expansion factor, output date range and ordering."""
    types = dict(original.dtypes)
    schema_ok = all(c in types for c in required) and types.get(start) == "date" and types.get(end) == "date"
    ins = original.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(~F.coalesce(valid_interval(start, end), F.lit(False))).alias("r"))
    outs = split.agg(F.count(F.lit(1)).alias("n"), F.min(start).alias("lo"), F.max(end).alias("hi"),
                     F.coalesce(F.bool_and(F.col(start) <= F.col(end)), F.lit(True)).alias("ok"))
    # Each figure is a scalar subquery over a global aggregate.
    rows_in, rejected = ins.select("n").scalar(), ins.select("r").scalar()
    rows_out = outs.select("n").scalar()
    return original.sparkSession.range(1).select(
        F.lit(schema_ok).alias("SCHEMA_OK"), rows_in.alias("ROWS_IN"), rejected.alias("ROWS_REJECTED"),
        rows_out.alias("ROWS_OUT"),
        F.try_divide(rows_out.cast("double"), (rows_in - rejected).cast("double")).alias("EXPANSION"),
        outs.select("lo").scalar().alias("MIN_PERIOD_DT"), outs.select("hi").scalar().alias("MAX_PERIOD_END_DT"),
        outs.select("ok").scalar().alias("ALL_ORDERED"))
