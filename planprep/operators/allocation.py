"""Sharing a forecast for a group among the group's members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sales_weights(sales: DataFrame, keys: Sequence[str], quantity: str) -> DataFrame:
    """Total ``quantity`` per ``keys`` as ``WEIGHT``.  Quantities that are null, NaN
    or not above zero don't count, and exact repeats of a row count once."""
    sold = sales.where((F.col(quantity) > 0) & ~F.isnan(quantity)).dropDuplicates()
    return sold.groupBy(*keys).agg(F.sum(quantity).alias("WEIGHT"))


def share_among_members(rows: DataFrame, members: DataFrame, weights: DataFrame, group: str, member: str,
                        place: str, measures: Sequence[str]) -> DataFrame:
    """One row per row of ``rows`` and member of its ``group``, each measure
    times the member's share of the group's weight at the row's ``place``.

    ``members`` has ``group`` and ``member``, ``weights`` has ``member``, ``place``
    and ``WEIGHT``.  Members without weight get nothing, unless none has any: then
    all share equally.  A row whose group has no members stays whole, with a null
    member.  The members of a group are a short list, so the rows themselves are
    never grouped and repeats stay.
    """
    listed = lambda weight: F.collect_list(F.struct(F.col(member), weight.alias("part")))
    pairs = members.select(group, member).distinct()
    sold = (pairs.join(weights, member).groupBy(group, place)
            .agg(listed(F.col("WEIGHT")).alias("sold"), F.sum("WEIGHT").alias("sold_total")))
    every = pairs.groupBy(group).agg(listed(F.lit(1.0)).alias("every"))
    whole = F.array(F.struct(F.lit(None).cast(members.schema[member].dataType).alias(member), F.lit(1.0).alias("part")))
    shared = (rows.join(sold, [group, place], "left").join(every, group, "left")
              .withColumn("total", F.coalesce("sold_total", F.size("every").cast("double"), F.lit(1.0)))
              .withColumn("share", F.explode(F.coalesce("sold", "every", whole))))
    return shared.select(f"share.{member}", *[
        (F.col(c) * F.col("share.part") / F.col("total")).alias(c) if c in measures else F.col(c) for c in rows.columns])
