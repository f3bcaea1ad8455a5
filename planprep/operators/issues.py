"""The issue table: hierarchy labels, the canonical form and reports.

Findings of different checks have different shapes.  ``hierarchy_levels``
relabels their leaf ids as hierarchy-level columns, ``canonical_issues`` gives
them the fixed 14-column form the planning system loads, and the reports
summarise a canonical table by type, table and severity.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from planprep.functions.periods import period_start
from planprep.sources.schemas import ISSUE_COLUMNS, issue_schema

DIMENSIONS = ("PRODUCT", "LOCATION", "CUSTOMER", "DISTR_CHANNEL")


def leaf_level(hierarchy: StructType | Sequence[str], dim: str) -> int:
    """Level of a dimension's leaf id: its hierarchy's level columns plus one.

    Only the hierarchy's schema is read, never its rows.
    """
    names = hierarchy.fieldNames() if isinstance(hierarchy, StructType) else list(hierarchy)
    return sum(1 for c in names if f"{dim}_LVL_ID" in c) + 1


def _integral(dtype: str) -> bool:
    return dtype in ("tinyint", "smallint", "int", "bigint")


def hierarchy_levels(findings: DataFrame, levels: Mapping[str, int]) -> DataFrame:
    """Rename ``<DIM>_ID`` to ``<DIM>_LVL_ID<L>`` and set ``<DIM>_LVL = L``.

    ``levels`` maps a dimension to its leaf level.  Dimensions whose id column
    is absent are skipped.  Integer ids are cast to bigint; an id column of
    another type is relabelled without a cast, since a cast would truncate
    fractional ids.  Output order: level ids, levels, then the other columns.
    """
    types = dict(findings.dtypes)
    ids, lvls, used = [], [], set()
    for dim in DIMENSIONS:
        col = f"{dim}_ID"
        if dim not in levels or col not in types:
            continue
        lv = int(levels[dim])
        c = F.col(col).cast("long") if _integral(types[col]) else F.col(col)
        ids.append(c.alias(f"{dim}_LVL_ID{lv}"))
        lvls.append(F.lit(lv).cast("int").alias(f"{dim}_LVL"))
        used.add(col)
    rest = [F.col(c) for c in findings.columns if c not in used]
    return findings.select(*ids, *lvls, *rest)


def canonical_issues(findings: DataFrame, levels: Mapping[str, int],
                     time_level: str | None = None) -> DataFrame:
    """The fixed 14-column issue form.

    ``<DIM>_LVL_ID`` holds the finding's ``<DIM>_ID`` (null where absent),
    ``<DIM>_LVL`` the leaf level of every configured dimension, ``PERIOD_DT``
    the finding's ``PERIOD_DT`` (optionally moved to the start of its period
    at ``time_level``), and the five tags as the finding carries them.
    """
    have = dict(findings.dtypes)

    def pick(name: str, dtype: str) -> str:
        return f"CAST(`{name}` AS {dtype})" if name in have else f"CAST(NULL AS {dtype})"

    def pick_id(name: str) -> str:
        """The id, or null if it is no whole number and so has no place in the form."""
        if name not in have or _integral(have[name]):
            return pick(name, "BIGINT")
        return f"TRY_CAST(CASE WHEN TRY_CAST(`{name}` AS DECIMAL(38, 10)) % 1 = 0 THEN `{name}` END AS BIGINT)"

    # One SQL projection, parsed in a single call (the form is fixed, so
    # there is nothing to build column by column).
    exprs = [f"{pick_id(f'{d}_ID')} AS {d}_LVL_ID" for d in DIMENSIONS]
    exprs += [f"CAST({int(levels[d]) if d in levels else 'NULL'} AS INT) AS {d}_LVL" for d in DIMENSIONS]
    exprs += [f"{pick('PERIOD_DT', 'DATE')} AS PERIOD_DT",
              f"{pick('INPUT_COLUMN', 'STRING')} AS INPUT_COLUMN",
              f"{pick('INPUT_TABLE', 'STRING')} AS INPUT_TABLE",
              f"{pick('INPUT_VALUE', 'DOUBLE')} AS INPUT_VALUE",
              f"{pick('WARNING_TYPE', 'STRING')} AS WARNING_TYPE",
              f"{pick('WARNING', 'STRING')} AS WARNING"]
    out = findings.selectExpr(*exprs)
    return to_period_start(out, time_level) if time_level else out


def to_period_start(issues: DataFrame, time_level: str) -> DataFrame:
    """Replace ``PERIOD_DT`` of a canonical table by its period start."""
    return issues.withColumn("PERIOD_DT", period_start(F.col("PERIOD_DT"), time_level))


def empty_issues(spark) -> DataFrame:
    return spark.createDataFrame([], issue_schema())


def issue_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Issues that only one of two issue tables reports, once each, with
    ``STATUS`` 'new' or 'resolved' and the ``ISSUE_COUNT`` of their rows.

    Null equals null.  Issues in both tables are left out, whatever their
    counts.  One grouped union, so repeats shrink before the shuffle.
    """
    columns = issue_schema().fieldNames()
    both = previous.select(*columns, F.lit(1).alias("__run")).unionByName(current.select(*columns, F.lit(2).alias("__run")))
    # A number for the run, unlike a text, lets Spark aggregate without sorting.
    return (both.groupBy(*columns).agg(F.bit_or("__run").alias("__runs"), F.count("*").alias("ISSUE_COUNT"))
            .where("__runs <> 3")
            .select(*columns, F.when(F.col("__runs") == 1, "resolved").otherwise("new").alias("STATUS"), "ISSUE_COUNT"))


# ---------------------------------------------------------------- reports

def severity(total: Column) -> Column:
    """Grade an issue count: above 1000 CRITICAL, above 100 HIGH, above 10
    MEDIUM, 1 to 10 LOW, null for none."""
    return (F.when(total > 1000, "CRITICAL").when(total > 100, "HIGH")
            .when(total > 10, "MEDIUM").when(total >= 1, "LOW"))


def issue_counts(issues: DataFrame) -> DataFrame:
    """The number of issues per warning type and table: all that the counting
    reports need.  Counts of several issue tables can be appended."""
    return issues.groupBy("WARNING_TYPE", "INPUT_TABLE").agg(F.count("*").alias("ISSUE_COUNT"))


def first_issues(issues: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` issues per warning type and table in review order: all
    that samples and previews of up to ``n`` rows need."""
    kind = ["WARNING_TYPE", "INPUT_TABLE"]
    w = Window.partitionBy(*kind).orderBy(*_review_order(["WARNING"]))
    return _candidates(issues, kind, ["WARNING"], n).withColumn("__no", F.row_number().over(w)).where(F.col("__no") <= n).drop("__no")


def _total(issues: DataFrame, where: Column | None = None) -> Column:
    """The number of issues in an issue table or in ``issue_counts``."""
    n = F.col("ISSUE_COUNT") if "ISSUE_COUNT" in issues.columns else F.lit(1)
    return F.coalesce(F.sum(n if where is None else F.when(where, n)), F.lit(0)).cast("long")


def issues_by_type(issues: DataFrame) -> DataFrame:
    """Issues per warning type.  Like all counting reports it takes an issue
    table or ``issue_counts`` of one."""
    return issues.groupBy("WARNING_TYPE").agg(_total(issues).alias("ISSUE_COUNT"))


def issues_by_table(issues: DataFrame) -> DataFrame:
    return issues.groupBy("INPUT_TABLE").agg(_total(issues).alias("ISSUE_COUNT"))


def issue_severity(issues: DataFrame) -> DataFrame:
    total = issues.agg(_total(issues).alias("TOTAL_ISSUES"))
    return total.select("TOTAL_ISSUES", severity(F.col("TOTAL_ISSUES")).alias("SEVERITY"))


def issue_summary(issues: DataFrame, types: Sequence[str]) -> DataFrame:
    """One row: total, severity and the count of each listed warning type."""
    counts = issues.agg(_total(issues).alias("TOTAL_ISSUES"),
                        *[_total(issues, F.col("WARNING_TYPE") == t).alias(f"{t.upper()}_ISSUES") for t in types])
    return counts.select("TOTAL_ISSUES", severity(F.col("TOTAL_ISSUES")).alias("SEVERITY"),
                         *[f"{t.upper()}_ISSUES" for t in types])


def top_issue_tables(issues: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` tables or pairs with most issues, ties broken by name.

    The counts are a small per-table aggregate; the ranking is a top-n of it
    (``TakeOrderedAndProject``), numbered afterwards.
    """
    order = [F.col("ISSUE_COUNT").desc(), F.col("INPUT_TABLE").asc_nulls_last()]
    top = issues_by_table(issues).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("RANK"),
                      "INPUT_TABLE", "ISSUE_COUNT")


def _review_columns(first: Sequence[str]) -> list[str]:
    return [*first, *[c for c in ISSUE_COLUMNS if c not in first]]


def _review_order(first: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in _review_columns(first)]


def _candidates(issues: DataFrame, kind: Sequence[str], first: Sequence[str], n: int) -> DataFrame:
    """``issues`` without rows that ``n`` others of their ``kind`` precede in
    the same batch.  A window over the rest sorts a few rows for each batch, not
    every issue of a task."""
    order = [(c, "ascending") for c in _review_columns([*kind, *first])]

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.take(pc.sort_indices(batch, sort_keys=order, null_placement="at_end"))
            early = np.arange(len(rows)) < n
            for c in kind:
                codes = rows.column(c).dictionary_encode(null_encoding="encode").indices.to_numpy()
                early[n:] |= codes[n:] != codes[:max(len(codes) - n, 0)]
            yield rows.filter(pa.array(early))

    return issues.mapInArrow(kept, issues.schema)


def issue_samples(issues: DataFrame, per_type: int = 3) -> DataFrame:
    """The first ``per_type`` issues of each warning type.

    Each task forwards at most ``per_type`` rows per type, and never holds or
    sorts all its issues.
    """
    w = Window.partitionBy("WARNING_TYPE").orderBy(*_review_order(["INPUT_TABLE", "WARNING"]))
    ranked = _candidates(issues, ["WARNING_TYPE"], ["INPUT_TABLE", "WARNING"], per_type).withColumn("SAMPLE_NO", F.row_number().over(w).cast("int"))
    return (ranked.where(F.col("SAMPLE_NO") <= per_type)
            .select("WARNING_TYPE", "SAMPLE_NO", "INPUT_TABLE", "WARNING"))


def issue_preview(issues: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` issues in review order, numbered."""
    order = _review_order(["WARNING_TYPE", "INPUT_TABLE", "WARNING"])
    top = issues.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("ROW_NO"),
                      *ISSUE_COLUMNS)


# ---------------------------------------------------------------- dimension ids

def ids_missing_from_hierarchy(facts: DataFrame, checks: Sequence[tuple[str, DataFrame, str]],
                               name_col: str = "COLUMN_NAME", id_col: str = "ID") -> DataFrame:
    """Ids of fact columns that their hierarchy column does not hold.

    ``checks`` lists (fact column, hierarchy frame, hierarchy column).  The
    fact columns are unpivoted in one scan and counted per (column, id) with
    a map-side partial count, so the hot product's millions of rows leave
    each task as one row.  The hierarchy ids join as a second side of the
    same grouped union: one shuffle, no join, no size assumption.
    """
    unpivot = F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).cast("long").alias("v"))
                        for c, _, _ in checks])
    counted = (facts.select(F.inline(unpivot))
               .where(F.col("v").isNotNull())
               .select(F.col("n").alias(name_col), F.col("v").alias(id_col),
                       F.lit(1).cast("long").alias("__rows"), F.lit(1).cast("long").alias("__bit")))
    known = []
    for c, hier, hcol in checks:
        known.append(hier.select(F.lit(c).alias(name_col), F.col(hcol).cast("long").alias(id_col),
                                 F.lit(0).cast("long").alias("__rows"), F.lit(2).cast("long").alias("__bit")))
    both = counted
    for k in known:
        both = both.unionByName(k)
    grouped = both.groupBy(name_col, id_col).agg(F.sum("__rows").alias("ROW_COUNT"),
                                                 F.bit_or("__bit").alias("__mask"))
    return grouped.where(F.col("__mask") == 1).select(name_col, id_col, "ROW_COUNT")
