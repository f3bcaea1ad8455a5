"""Data-quality findings over a single table or a pair of tables.

Every check returns the offending rows or keys tagged with five columns:
``INPUT_COLUMN``, ``INPUT_TABLE``, ``INPUT_VALUE``, ``WARNING_TYPE`` and
``WARNING``.  Set differences (keys of one table missing from another) are
computed as a grouped union: both sides are projected to the key columns,
tagged with a bit per table and grouped once.  This costs one shuffle,
matches null with null the way a key comparison should, and the map-side
partial aggregation collapses repeated keys before they leave the executor,
so a hot key never floods one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FractionalType, IntegralType, NullType, NumericType, StructType

from planprep.functions.roles import shared_date_columns, shared_id_columns, shared_time_ids
from planprep.functions.text import number_text, tenths_half_up, two_decimals

VAL_RANGE = "val_range"
CROSS = "cross_consistency"
TIME_CROSS = "time_cross_consistency"


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, filling absent columns with null and
    keeping repeats.  Numbers widen the way Spark widens them; a column that
    holds unlike types (a date here, text there) becomes text."""
    frames = list(frames)
    types: dict[str, set] = {}
    for f in frames:
        for field in f.schema.fields:
            if not isinstance(field.dataType, NullType):
                types.setdefault(field.name, set()).add(field.dataType)
    unlike = [c for c, found in types.items()
              if len(found) > 1 and not all(isinstance(t, NumericType) for t in found)]
    if unlike:
        frames = [f.withColumns({c: F.col(c).cast("string") for c in unlike if c in f.columns}) for f in frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------- value range

def value_range(df: DataFrame, table: str, columns: Sequence[str], threshold: float = 0.0) -> DataFrame:
    """One row per input row and checked column whose value is below
    ``threshold`` (strictly); null and NaN never qualify.

    The output keeps every input column and adds the tags; ``INPUT_VALUE`` is
    the threshold and the message quotes the row's own value.  All columns
    are checked in one scan: the disjunction of the tests is pushed into the
    scan, and the qualifying columns of a surviving row are exploded.
    """
    columns = [c for c in columns if c in df.columns]
    th = float(threshold)
    th_text = number_text(th)

    def bad(c: str) -> Column:
        return F.col(c) < F.lit(th)

    def tags(name: Column, value: Column) -> dict[str, Column]:
        return {
            "INPUT_COLUMN": name,
            "INPUT_TABLE": F.lit(table),
            "INPUT_VALUE": F.lit(th),
            "WARNING_TYPE": F.lit(VAL_RANGE),
            "WARNING": F.concat(F.lit("Value "), name, F.lit("="), two_decimals(value),
                                F.lit(f" is below threshold {th_text} in {table}")),
        }

    if len(columns) == 1:
        c = columns[0]
        return df.where(bad(c)).withColumns(tags(F.lit(c), F.col(c)))
    cond = bad(columns[0])
    for c in columns[1:]:
        cond = cond | bad(c)
    hits = F.filter(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value"))
                              for c in columns]),
                    lambda x: x["value"] < F.lit(th))
    hit = "__hit"
    return (df.where(cond)
            .withColumn(hit, F.explode(hits))
            .withColumns(tags(F.col(f"{hit}.name"), F.col(f"{hit}.value")))
            .drop(hit))


# ---------------------------------------------------------------- key sets

#: How far left of a table's own bit the bit of its late rows is.
LATE = 31


def bit_of(bit: int, late: str | None) -> str:
    """A row's bit as SQL; rows that meet the condition ``late``, or may do so,
    get another one."""
    return f"CAST({bit} AS BIGINT)" if late is None else f"IF(NOT ({late}), {bit}L, {bit << LATE}L)"


def without_late(presence: DataFrame) -> DataFrame:
    """What ``presence`` would be had the late rows never arrived."""
    return presence.withColumn("__mask", F.expr(f"__mask & {(1 << LATE) - 1}L")).where("__mask <> 0")


def with_late(presence: DataFrame) -> DataFrame:
    """``presence`` with late rows counted like all others."""
    return presence.withColumn("__mask", F.expr(f"(__mask | shiftright(__mask, {LATE})) & {(1 << LATE) - 1}L"))


def changed_by_late(presence: DataFrame) -> DataFrame:
    """The keys that late rows brought to a table that lacked them."""
    return presence.where(f"(shiftright(__mask, {LATE}) & ~__mask) <> 0")


def key_presence(sides: Sequence[tuple[DataFrame, int, str | None]], keys: Sequence[str]) -> DataFrame:
    """Distinct key combinations with a bit mask of the sides holding them.

    ``sides`` lists a frame with the columns ``keys``, its bit and an SQL condition
    for its late rows, or None.  Nulls group with nulls.
    """
    tagged = [df.select(*[F.col(k) for k in keys], F.expr(bit_of(bit, late)).alias("__bit")) for df, bit, late in sides]
    return union_all(tagged).groupBy(*keys).agg(F.bit_or("__bit").alias("__mask"))


def orphan_keys(a: DataFrame, b: DataFrame, keys: Sequence[str] | None = None,
                b_keys: Sequence[str] | None = None) -> DataFrame:
    """Distinct key combinations of ``a`` that equal none of ``b``'s,
    compared whole with null equal to null.

    ``keys`` default to the shared id columns in ``a``'s order; ``b_keys``
    names ``b``'s columns when they differ (matched by position).
    """
    keys = list(keys) if keys is not None else shared_id_columns(a.columns, b.columns)
    b_keys = list(b_keys) if b_keys is not None else keys
    b_side = b.select(*[F.col(bk).alias(k) for bk, k in zip(b_keys, keys)])
    present = key_presence([(a, 1, None), (b_side, 2, None)], keys)
    return present.where(F.col("__mask") == 1).select(*keys)


def tag_cross(df: DataFrame, a_name: str, b_name: str) -> DataFrame:
    return df.withColumns({
        "INPUT_TABLE": F.lit(f"{a_name} && {b_name}"),
        "WARNING_TYPE": F.lit(CROSS),
        "WARNING": F.lit(f"IDs from {a_name} not found in {b_name}"),
    })


def cross_consistency_pair(a: DataFrame, b: DataFrame, a_name: str, b_name: str,
                           keys: Sequence[str] | None = None) -> DataFrame:
    """Orphan keys of ``a`` against ``b``, tagged as a cross-consistency issue."""
    return tag_cross(orphan_keys(a, b, keys), a_name, b_name)


@dataclass(frozen=True)
class Pair:
    a: str
    b: str
    keys: tuple[str, ...]


def plan_pairs(columns: dict[str, Sequence[str]], pairs: Sequence[tuple[str, str]],
               restrict: Sequence[str] | None = None) -> list[Pair]:
    """Key columns of each ordered pair; pairs sharing no key are left out.

    ``restrict`` limits keys to the listed names (the four dimension ids).
    """
    out = []
    for a, b in pairs:
        keys = shared_id_columns(columns[a], columns[b])
        if restrict is not None:
            keys = [k for k in keys if k in restrict]
        if keys:
            out.append(Pair(a, b, tuple(keys)))
    return out


@dataclass(frozen=True)
class KeySet:
    """Ordered pairs that share one key set, with a bit per table."""
    label: str
    keys: tuple[str, ...]
    bits: dict
    pairs: tuple[Pair, ...]


def plan_key_sets(pairs: Sequence[Pair]) -> list[KeySet]:
    groups: dict[frozenset, list[Pair]] = {}
    for p in pairs:
        groups.setdefault(frozenset(p.keys), []).append(p)
    out = []
    for i, group in enumerate(groups.values()):
        names: list[str] = []
        for p in group:
            for n in (p.a, p.b):
                if n not in names:
                    names.append(n)
        out.append(KeySet(f"k{i}", group[0].keys, {n: 1 << j for j, n in enumerate(names)}, tuple(group)))
    return out


def all_keys(key_sets: Sequence[KeySet]) -> list[str]:
    keys: list[str] = []
    for ks in key_sets:
        keys += [k for k in ks.keys if k not in keys]
    return keys


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def key_types(schemas: Mapping[str, StructType], key_sets: Sequence[KeySet]) -> dict[str, str]:
    """The type in which each key column is compared: its own, the wider one if
    tables hold different numbers, text if they hold unlike types."""
    out = {}
    for key in all_keys(key_sets):
        types = {schemas[n][key].dataType for ks in key_sets if key in ks.keys for n in ks.bits}
        if all(isinstance(t, IntegralType) for t in types):
            out[key] = "bigint"
        elif len(types) == 1:
            out[key] = types.pop().simpleString()
        elif all(isinstance(t, NumericType) for t in types):
            out[key] = "double" if any(isinstance(t, FractionalType) and not isinstance(t, DecimalType) for t in types) \
                else "decimal(38,10)"
        else:
            out[key] = "string"
    return out


def presence_events(tables: Mapping[str, DataFrame], key_sets: Sequence[KeySet],
                    late: Mapping[str, str] = MappingProxyType({})) -> DataFrame:
    """One row per table row and key set it takes part in: the key set's
    label, the key columns (null where the key set lacks one) and the
    table's bit.  Each table is scanned once, whatever the number of key sets.
    ``late`` gives tables an SQL condition for their late rows.  Works on batch
    and streaming frames alike."""
    types = key_types({n: df.schema for n, df in tables.items()}, key_sets)
    parts = []
    for name, df in tables.items():
        rows = []
        for ks in key_sets:
            if name in ks.bits:
                keys = [f"'{c}', CAST({f'`{c}`' if c in ks.keys else 'NULL'} AS {t})" for c, t in types.items()]
                rows.append(f"named_struct('__keyset', {_sql_text(ks.label)}, {', '.join(keys)}, "
                            f"'__bit', {bit_of(ks.bits[name], late.get(name))})")
        if rows:
            parts.append(df.selectExpr(f"inline(array({', '.join(rows)}))"))
    return union_all(parts)


def presence_of(events: DataFrame, key_sets: Sequence[KeySet]) -> DataFrame:
    return events.groupBy("__keyset", *all_keys(key_sets)).agg(F.bit_or("__bit").alias("__mask"))


def orphans_from_presence(presence: DataFrame, key_sets: Sequence[KeySet]) -> DataFrame:
    """Explode each key combination into the ordered pairs it is an orphan
    for: present in the pair's first table, absent from its second."""
    branches = []
    for ks in key_sets:
        pairs = ", ".join(
            f"named_struct('a', CAST({ks.bits[p.a]} AS BIGINT), 'b', CAST({ks.bits[p.b]} AS BIGINT), "
            f"'INPUT_TABLE', {_sql_text(f'{p.a} && {p.b}')}, "
            f"'WARNING', {_sql_text(f'IDs from {p.a} not found in {p.b}')})"
            for p in ks.pairs)
        branches.append(f"WHEN __keyset = {_sql_text(ks.label)} THEN array({pairs})")
    labels = f"CASE {' '.join(branches)} END"
    hits = f"explode(filter({labels}, x -> (__mask & x.a) != 0 AND (__mask & x.b) = 0)) AS __p"
    cols = [f"`{c}`" for c in all_keys(key_sets)]
    return (presence.selectExpr(*cols, hits)
            .selectExpr(*cols, "__p.INPUT_TABLE AS INPUT_TABLE", f"{_sql_text(CROSS)} AS WARNING_TYPE",
                        "__p.WARNING AS WARNING"))


def cross_consistency(tables: dict[str, DataFrame], pairs: Sequence[Pair]) -> DataFrame | None:
    """Orphan keys for many ordered pairs in one grouped union.

    One scan per table gives its keys for every key set it takes part in,
    tagged with the key set and the table's bit; one aggregation over all key
    sets gives each key combination's presence mask, which tells at once
    which ordered pairs it is an orphan for.  Seven tables and 42 pairs cost
    seven scans and one shuffle, not one join per pair.  Ids keep their type,
    so text and fractional ones compare as they are.  Returns None when no pair
    has keys.
    """
    if not pairs:
        return None
    key_sets = plan_key_sets(pairs)
    return orphans_from_presence(presence_of(presence_events(tables, key_sets), key_sets), key_sets)


# ---------------------------------------------------------------- time checks

@dataclass(frozen=True)
class TimeKeys:
    ids: tuple[str, ...]
    dates: tuple[str, ...]

    @property
    def all(self) -> list[str]:
        return list(self.ids) + list(self.dates)


def time_keys(a_columns: Sequence[str], b_columns: Sequence[str]) -> TimeKeys | None:
    """Product/location ids and ``_DT`` dates both tables share, or None
    when either is missing (the pair is then skipped)."""
    ids = shared_time_ids(a_columns, b_columns)
    dates = shared_date_columns(a_columns, b_columns)
    if not ids or not dates:
        return None
    return TimeKeys(tuple(ids), tuple(dates))


def gap_presence(a: DataFrame, b: DataFrame, keys: Sequence[str], b_keys: Sequence[str] | None = None,
                 late: tuple[str | None, str | None] = (None, None)) -> DataFrame:
    """Distinct key combinations of both sides with their presence mask
    (1: only ``a``, 2: only ``b``, 3: both).  ``late`` has each side's condition
    for late rows."""
    if b_keys is not None:
        b = b.select(*[F.col(bk).alias(k) for bk, k in zip(b_keys, keys)])
    return key_presence([(a, 1, late[0]), (b, 2, late[1])], keys)


def time_gaps(a: DataFrame, b: DataFrame, keys: Sequence[str],
              b_keys: Sequence[str] | None = None) -> DataFrame:
    """Distinct (ids, date) combinations of ``a`` missing from ``b``; null
    matches null.  ``b_keys`` renames ``b``'s columns (e.g. a stock day
    called ``PERIOD_START_DT``) onto ``keys`` by position."""
    return gap_presence(a, b, keys, b_keys).where(F.col("__mask") == 1).select(*keys)


def gap_share(presence: DataFrame, side: int = 1) -> DataFrame:
    """One row: ``TOTAL_KEYS`` (distinct keys of the side with bit ``side``)
    and ``GAP_KEYS`` (those only that side holds), from a two-sided presence
    table (bits 1 and 2)."""
    m = F.col("__mask")
    return presence.agg(F.count_if(m.bitwiseAND(F.lit(side)) != 0).alias("TOTAL_KEYS"),
                        F.count_if(m == side).alias("GAP_KEYS"))


def missing_share(a: DataFrame, b: DataFrame, a_name: str, b_name: str, keys: Sequence[str],
                  threshold_pct: float, b_keys: Sequence[str] | None = None) -> DataFrame:
    """Share of ``a``'s distinct keys that ``b`` lacks, with the gate.

    ``EXCEEDS`` is ``100 * gaps > threshold * total``, compared exactly.
    """
    return share_row(gap_share(gap_presence(a, b, keys, b_keys)), a_name, b_name, threshold_pct)


def share_row(share: DataFrame, a_name: str, b_name: str, threshold_pct: float) -> DataFrame:
    total, gaps = F.col("TOTAL_KEYS"), F.col("GAP_KEYS")
    return share.select(
        F.lit(f"{a_name} && {b_name}").alias("INPUT_TABLE"), total, gaps,
        F.try_divide(F.lit(100.0) * gaps, total.cast("double")).alias("MISSING_PCT"),
        _exceeds(gaps, total, threshold_pct).alias("EXCEEDS"))


def missing_share_both_ways(a: DataFrame, b: DataFrame, a_name: str, b_name: str, keys: Sequence[str],
                            threshold_pct: float) -> DataFrame:
    """``missing_share`` in both directions from one presence aggregation."""
    presence = gap_presence(a, b, keys)
    return (share_row(gap_share(presence, 1), a_name, b_name, threshold_pct)
            .unionByName(share_row(gap_share(presence, 2), b_name, a_name, threshold_pct)))


def _exceeds(gaps: Column, total: Column, threshold_pct: float) -> Column:
    th = float(threshold_pct)
    if th.is_integer():
        return F.lit(100).cast("long") * gaps > F.lit(int(th)).cast("long") * total
    return F.lit(100).cast("decimal(38,0)") * gaps > F.lit(th).cast("decimal(38,10)") * total


def missing_share_by_key(a: DataFrame, b: DataFrame, ids: Sequence[str], date: str,
                         max_pct: float) -> DataFrame:
    """Id combinations of ``a`` whose dates lack a ``b`` row of the same ids
    and date in more than ``max_pct`` percent of cases.

    ``TOTAL_DATES`` counts ``a``'s distinct dates per id (a null date is one
    value), ``MISSING_DATES`` those ``b`` lacks (null equal to null).  The
    first aggregation is by (ids, date), the second by ids; both combine
    partially before their shuffle.
    """
    ids = list(ids)
    m = F.col("__mask")
    presence = gap_presence(a, b, ids + [date])
    per_key = (presence.where(m.bitwiseAND(F.lit(1)) != 0).groupBy(*ids)
               .agg(F.count(F.lit(1)).alias("TOTAL_DATES"), F.count_if(m == 1).alias("MISSING_DATES")))
    total, missing = F.col("TOTAL_DATES"), F.col("MISSING_DATES")
    return (per_key.where(_exceeds(missing, total, max_pct))
            .withColumn("MISSING_PCT", F.lit(100.0) * missing / total))


def rare_keys(a: DataFrame, ids: Sequence[str], date: str, max_periods: int) -> DataFrame:
    """Id combinations of ``a`` seen in at most ``max_periods`` distinct
    dates.  Rows with a null id are dropped; null dates are not counted.

    ``count_distinct`` is planned as two aggregations (ids and date, then
    ids), each with a map-side partial step, so a series with millions of
    rows reaches the final task as at most one row per distinct date.
    """
    cond = F.lit(True)
    for c in ids:
        cond = cond & F.col(c).isNotNull()
    return (a.where(cond).groupBy(*ids)
            .agg(F.count_distinct(F.col(date)).alias("PERIOD_COUNT"))
            .where(F.col("PERIOD_COUNT") <= F.lit(max_periods)))


def time_cross_consistency(a: DataFrame, b: DataFrame, a_name: str, b_name: str,
                           threshold: float, keys: TimeKeys | None = None,
                           min_periods: float | None = None) -> DataFrame | None:
    """Gap and rare-id findings of ``a`` against ``b``.

    Gap rows (every distinct key combination of ``a`` that ``b`` lacks) are
    emitted only when ``100 * gaps > threshold * total``; rare-id rows (ids
    in ``min_periods`` or fewer periods of ``a``, counting ``a``'s first
    shared date; ``min_periods`` defaults to ``threshold``) are emitted
    regardless.  Returns None when the tables share no product/location id
    or no date column.
    """
    keys = keys or time_keys(a.columns, b.columns)
    if keys is None:
        return None
    return time_findings(gap_presence(a, b, keys.all), keys, a_name, b_name, threshold, min_periods)


def time_cross_consistency_both_ways(a: DataFrame, b: DataFrame, a_name: str, b_name: str,
                                     threshold: float) -> DataFrame | None:
    """Both directions of ``time_cross_consistency`` from one presence
    aggregation (the shared keys are the same set either way)."""
    keys = time_keys(a.columns, b.columns)
    back = time_keys(b.columns, a.columns)
    if keys is None or back is None:
        return None
    presence = gap_presence(a, b, keys.all)
    return union_all([time_findings(presence, keys, a_name, b_name, threshold, side=1),
                      time_findings(presence, keys, b_name, a_name, threshold, side=2)])


def time_findings(presence: DataFrame, keys: TimeKeys, a_name: str, b_name: str,
                  threshold: float, min_periods: float | None = None, side: int = 1) -> DataFrame:
    """Time cross-consistency findings from a presence table of the pair's
    distinct (ids, dates) with side bits (1 for ``a``, 2 for ``b``).

    Both finding kinds read the one presence aggregation: gap rows are its
    ``a``-only rows, rare ids are counted over its ``a`` rows (already one row
    per distinct id and date), so the pair costs a single shuffle of keys
    plus a small one by id.  ``side`` names ``a``'s bit: with ``side=2`` the
    same presence table gives the reverse direction.
    """
    m = F.col("__mask")
    gated = gated_gaps(presence, keys.all, a_name, b_name, threshold, side)
    th = float(threshold)
    periods = th if min_periods is None else float(min_periods)
    # An aggregated flag drops the null ids: a filter on the ids themselves would
    # be pushed below the presence aggregation, which could then not be shared.
    unknown = F.lit(False)
    for c in keys.ids:
        unknown = unknown | F.col(c).isNull()
    rare = (presence.where(m.bitwiseAND(F.lit(side)) != 0).groupBy(*keys.ids)
            .agg(F.count_distinct(F.col(keys.dates[0])).alias("__periods"), F.max(unknown).alias("__unknown"))
            .where((F.col("__periods") <= periods) & ~F.col("__unknown")))
    return union_all([gated, rare_findings(rare, keys.ids, a_name, th, periods)])


def rare_findings(rare: DataFrame, ids: Sequence[str], a_name: str, threshold: float, periods: float) -> DataFrame:
    return rare.select(*ids, F.lit(a_name).alias("INPUT_TABLE"), F.lit(float(threshold)).alias("INPUT_VALUE"),
                       F.lit(TIME_CROSS).alias("WARNING_TYPE"),
                       F.lit(f"ID appears in {number_text(periods)} or fewer time periods in {a_name}").alias("WARNING"))


def gated_gaps(presence: DataFrame, cols: Sequence[str], a_name: str, b_name: str, threshold: float,
               side: int = 1) -> DataFrame:
    """The rows of ``presence`` that only ``side`` has, as findings, if they
    are more than ``threshold`` percent of all that it has."""
    m = F.col("__mask")
    # The pair's totals are one scalar subquery (a global aggregate over the
    # same presence table, whose exchange the gap rows reuse), attached once
    # and read by every task as a value; no join.
    totals = gap_share(presence, side).select(F.struct("GAP_KEYS", "TOTAL_KEYS")).scalar()
    th = float(threshold)
    gap_n, total_n = "__totals.GAP_KEYS", "__totals.TOTAL_KEYS"
    exceeds = (f"100 * {gap_n} > {int(th)} * {total_n}" if th.is_integer()
               else f"CAST(100 AS DECIMAL(38, 0)) * {gap_n} > CAST({th!r} AS DECIMAL(38, 10)) * {total_n}")
    message = (f"concat(CAST({gap_n} AS STRING), ' records (', {tenths_half_up(gap_n, total_n)}, "
               f"{_sql_text(f'%) from {a_name} missing in {b_name}')})")
    return (presence.where(m == side)
             .withColumn("__totals", totals)
             .where(exceeds)
             .selectExpr(*[f"`{c}`" for c in cols],
                         f"{_sql_text(f'{a_name} && {b_name}')} AS INPUT_TABLE",
                         f"CAST({th!r} AS DOUBLE) AS INPUT_VALUE",
                         f"{_sql_text(TIME_CROSS)} AS WARNING_TYPE",
                         f"{message} AS WARNING"))


def repeated_keys(df: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Keys that several rows have, with their ``ROW_COUNT`` and ``VERSION_COUNT``,
    the number of different rows among them (columns of ``ignore`` aside).

    Null equals null, NaN equals NaN and the zeros are equal.  Repeats shrink
    before both shuffles.
    """
    versions = df.groupBy(*[c for c in df.columns if c not in ignore]).agg(F.count("*").alias("n"))
    return (versions.groupBy(*keys).agg(F.sum("n").alias("ROW_COUNT"), F.count("*").alias("VERSION_COUNT"))
            .where("ROW_COUNT > 1"))


# ---------------------------------------------------------------- coverage

def uncovered_dates(facts: DataFrame, intervals: DataFrame, ids: Sequence[str], date: str,
                    start: str, end: str, out_date: str = "PERIOD_DT") -> DataFrame:
    """Distinct (ids, date) of ``facts`` that no interval of the same ids
    covers (``start <= date <= end``; a null end is open; a null start or an
    inverted interval covers nothing).

    Computed as a sweep instead of a range join.  Each interval becomes a +1
    event on its start day and a -1 event the day after its end; fact days,
    start events and end events are grouped together by (ids, day), so each
    day carries its net change and whether a fact falls on it; a running sum
    over each id's days then counts the intervals open on that day.  Both
    shuffles (by id and day, then by id) carry at most one row per distinct
    day of an id, never one per interval or fact row, so a hot product or an
    id with thousands of overlapping intervals costs no pairwise comparisons.
    """
    days = day_changes(coverage_events([(facts, date)], [(intervals, start, end)], ids), ids)
    return fact_days(days, ids).where("__open0 <= 0").select(*ids, F.col("__day").alias(out_date))


def coverage_events(facts: Sequence[tuple[DataFrame, str]], intervals: Sequence[tuple[DataFrame, str, str]],
                    ids: Sequence[str]) -> DataFrame:
    """The days of several fact tables and the changes that several interval
    tables bring, as rows that can be added up in any order.

    ``facts`` lists tables with their date column, ``intervals`` tables with the
    columns of their first and last day.  ``__fact`` has a bit per fact table,
    and ``__delta<i>`` the change in open intervals of table ``i``.  Each table
    is read once (intervals twice).  Works on batch and streaming frames alike.
    """
    q = [f"`{c}`" for c in ids]

    def event(df: DataFrame, day: str, fact: int = 0, table: int | None = None, delta: int = 0) -> DataFrame:
        deltas = [f"CAST({delta if i == table else 0} AS BIGINT) AS __delta{i}" for i in range(len(intervals))]
        return df.selectExpr(*q, f"{day} AS __day", f"CAST({fact} AS BIGINT) AS __fact", *deltas)

    parts = [event(df.where(F.col(date).isNotNull()), f"`{date}`", fact=1 << i) for i, (df, date) in enumerate(facts)]
    for i, (df, start, end) in enumerate(intervals):
        valid = df.where(f"`{start}` IS NOT NULL AND (`{end}` IS NULL OR `{start}` <= `{end}`)")
        parts.append(event(valid, f"`{start}`", table=i, delta=1))
        parts.append(event(valid.where(f"`{end}` IS NOT NULL"), f"date_add(`{end}`, 1)", table=i, delta=-1))
    return union_all(parts)


def day_changes(events: DataFrame, ids: Sequence[str]) -> DataFrame:
    """The events of each (ids, ``__day``) added up."""
    deltas = [c for c in events.columns if c.startswith("__delta")]
    return events.groupBy(*ids, "__day").agg(F.bit_or("__fact").alias("__fact"), *[F.sum(c).alias(c) for c in deltas])


def fact_days(days: DataFrame, ids: Sequence[str]) -> DataFrame:
    """The days of ``day_changes`` on which a fact falls, with the number of
    intervals of table ``i`` that are open then in ``__open<i>``."""
    w = Window.partitionBy(*ids).orderBy("__day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    deltas = [c for c in days.columns if c.startswith("__delta")]
    return days.select(*ids, "__day", "__fact", *[F.sum(c).over(w).alias(c.replace("delta", "open")) for c in deltas]) \
        .where("__fact != 0")


def coverage_findings(days: DataFrame, ids: Sequence[str], pairs: Sequence[tuple[int, int, str, str]]) -> DataFrame:
    """Uncovered days as findings, from one sweep over ``day_changes``.

    ``pairs`` lists the number of a fact table and of the interval table that
    should cover it, with both names.
    """
    hits = ", ".join(
        f"IF((__fact & {1 << fact}) != 0 AND __open{table} <= 0, named_struct('INPUT_TABLE', {_sql_text(f'{a} && {b}')}, "
        f"'WARNING', {_sql_text(f'Dates from {a} not covered by {b}')}), NULL)" for fact, table, a, b in pairs)
    return (fact_days(days, ids)
            .selectExpr(*[f"`{c}`" for c in ids], "__day AS PERIOD_DT", f"explode(array_compact(array({hits}))) AS __p")
            .selectExpr(*[f"`{c}`" for c in ids], "PERIOD_DT", "__p.INPUT_TABLE AS INPUT_TABLE",
                        f"{_sql_text(TIME_CROSS)} AS WARNING_TYPE", "__p.WARNING AS WARNING"))


def interval_time_findings(facts: DataFrame, intervals: DataFrame, a_name: str, b_name: str, threshold: float,
                           ids: Sequence[str], date: str, start: str, end: str) -> DataFrame:
    """Time cross-consistency findings where ``b`` holds intervals: the days of
    ``a`` that none covers, if more than ``threshold`` percent, and the ids
    seen on at most ``threshold`` days.  Null dates are no days."""
    days = (fact_days(day_changes(coverage_events([(facts, date)], [(intervals, start, end)], ids), ids), ids)
            .select(*ids, F.col("__day").alias("PERIOD_DT"), F.when(F.col("__open0") > 0, 3).otherwise(1).alias("__mask")))
    rare = rare_keys(facts, ids, date, threshold)
    return union_all([gated_gaps(days, [*ids, "PERIOD_DT"], a_name, b_name, threshold),
                      rare_findings(rare, ids, a_name, threshold, threshold)])
