"""Life cycles of products, locations and customers applied to a forecast.

A life-cycle row says that from ``PERIOD_START_DT`` to ``PERIOD_END_DT`` (both
included; a null end is open) a node hands ``RELATION_SHARE`` of its volume
(null: all) to ``<DIM>_SUCCESSOR_ID``.  Without a successor that share is
closed and its volume dropped.  ``<OTHER>_LVL_ID`` columns limit a row to one
node of another dimension; null means all.  Active rows, and those whose
``PERIOD_TYPE`` is not known, change nothing.

A forecast piece is affected when its start day lies in the interval.  Several
rows may hold on that day: repeated ones count once, and shares that exceed 1
together are scaled down to 1, so no volume is made up.

Each node's rows are gathered into one list (a few entries per node), so every
piece meets at most one row and is split in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planprep.operators.disaggregate import FORECAST_MEASURES

#: Scope column of a life-cycle row -> forecast column that it limits.
SCOPES = {"PRODUCT_LVL_ID": "PRODUCT_LVL_ID6", "LOCATION_LVL_ID": "LOCATION_LVL_ID6",
          "CUSTOMER_LVL_ID": "CUSTOMER_LVL_ID4", "DISTR_CHANNEL_LVL_ID": "DISTR_CHANNEL_LVL_ID2"}


def apply_life_cycle(pieces: DataFrame, life: DataFrame, entity: str, life_entity: str, successor: str,
                     date: str = "PERIOD_DT", scopes: Mapping[str, str] = SCOPES,
                     measures: Sequence[str] = FORECAST_MEASURES) -> DataFrame:
    """Move or drop forecast volume of ``entity`` as ``life`` prescribes.

    Returns the pieces with the input's columns: unaffected pieces as they
    were, affected ones as a row for what stays (absent if nothing does) and
    one for each successor's part.
    """
    limits = {s: c for s, c in scopes.items() if s in life.columns}
    rows = (life.where("lower(trim(PERIOD_TYPE)) <> 'active'")
            .select(F.col(life_entity).alias("__node"), F.struct(
                F.col("PERIOD_START_DT").alias("since"), F.col("PERIOD_END_DT").alias("until"),
                F.col(successor).alias("heir"),
                F.expr("greatest(0D, least(1D, coalesce(RELATION_SHARE, 1D)))").alias("share"), *limits).alias("row"))
            .groupBy("__node").agg(F.collect_set("row").alias("__life")))
    scoped = "".join(f" AND (x.{s} IS NULL OR x.{s} <=> `{c}`)" for s, c in limits.items())
    hits = f"""filter(coalesce(__life, array()),
        x -> `{date}` >= x.since AND (x.until IS NULL OR `{date}` <= x.until){scoped})"""
    parts = f"""concat(
        filter(array(named_struct('heir', `{entity}`, 'share', 1D - least(1D, __given))), x -> x.share > 0),
        transform(filter(__hits, x -> x.heir IS NOT NULL AND x.share > 0),
                  x -> named_struct('heir', x.heir, 'share', x.share / greatest(1D, __given))))"""
    split = (pieces.join(rows, F.col(entity) == F.col("__node"), "left").withColumn("__hits", F.expr(hits))
             .withColumn("__given", F.expr("aggregate(__hits, 0D, (total, x) -> total + x.share)"))
             .withColumn("__part", F.explode(F.expr(parts))))
    # A share of 1 leaves a measure exactly as it was.
    return split.select(*[
        F.col("__part.heir").alias(c) if c == entity
        else F.expr(f"IF(__part.share = 1, `{c}`, `{c}` * __part.share)").alias(c) if c in measures else F.col(c)
        for c in pieces.columns])


def life_cycle_steps(tables, names: dict[str, tuple[str, str, str]]) -> list[tuple[DataFrame, str, str, str]]:
    """The (life table, forecast column, life id, successor) steps whose
    life-cycle table exists in ``tables``."""
    return [(tables.read(table), *columns) for table, columns in names.items() if tables.exists(table)]
