"""Quality suites: a list of rules validated against the tables and run as
one lazy union of findings in the canonical issue form.

A rule names a check, its table and its parameters.  Before anything runs,
every rule is validated against the table schemas (file footers only) and
gets a status: ``ok``, ``skipped`` (a named column or the shared keys are
missing) or ``error`` (a named table does not exist).  Only ``ok`` rules are
planned, so one bad rule cannot fail the others at run time.

Rules of the same kind are planned together: value-range rules on one table
share one scan, and every cross-consistency pair with the same key set shares
one grouped union (see ``operators.findings.cross_consistency``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from planprep.functions.roles import find_column, shared_id_columns
from planprep.operators import findings as fnd
from planprep.operators.issues import DIMENSIONS, canonical_issues, empty_issues, issue_changes, leaf_level
from planprep.sources.schemas import schema_of
from planprep.sources.tables import TableSet

VAL_RANGE, CROSS, TIME_CROSS = fnd.VAL_RANGE, fnd.CROSS, fnd.TIME_CROSS
TIME_GAPS = "time_gaps"            # dated keys of A missing from B (no share gate)
COVERAGE = "interval_coverage"     # dated keys of A that no interval of B covers
DIMENSION_IDS = tuple(f"{d}_ID" for d in DIMENSIONS)
DEFAULT_HIERARCHIES = {"PRODUCT": "in_product", "LOCATION": "in_location",
                       "CUSTOMER": "in_customer", "DISTR_CHANNEL": "in_distr_channel"}


@dataclass(frozen=True)
class Rule:
    """One configured check.

    ``column`` is the checked column of a value-range rule; ``other_table``
    the second table of a pair rule; ``threshold`` the bound (value range),
    the allowed missing share in percent and period count (time
    cross-consistency).  ``date``/``other_date`` name the time columns of a
    time-gap or coverage rule, ``other_end`` the interval end of coverage.  A
    time cross-consistency rule takes them too, where the two tables name
    their dates differently or the other one holds intervals.
    ``keys`` restricts a cross-consistency rule to the listed key names.
    ``problem`` marks a rule whose configuration is inconsistent.
    """

    check_name: str
    input_table: str
    column: str | None = None
    other_table: str | None = None
    threshold: float | None = None
    check_id: int | None = None
    date: str | None = None
    other_date: str | None = None
    other_end: str | None = None
    keys: tuple[str, ...] | None = None
    columns: tuple[str, ...] | None = None
    problem: str | None = None


@dataclass(frozen=True)
class Status:
    rule: Rule
    status: str
    reason: str | None = None


def _missing(tables: TableSet, names: Sequence[str | None]) -> str | None:
    for n in names:
        if n is not None and not tables.exists(n):
            return n
    return None


def validate(rule: Rule, tables: TableSet) -> tuple[Status, Rule]:
    """Check a rule against the tables' schemas; resolve column names
    (ignoring case) so the planned rule uses the stored spelling."""
    gone = _missing(tables, [rule.input_table, rule.other_table])
    if gone is not None:
        return Status(rule, "error", f"table {gone} does not exist"), rule
    if rule.problem:
        return Status(rule, "skipped", rule.problem), rule
    cols = tables.columns(rule.input_table)
    other = tables.columns(rule.other_table) if rule.other_table else []
    if rule.check_name == VAL_RANGE:
        wanted = list(rule.columns or ((rule.column,) if rule.column else ()))
        found = [find_column(cols, c) for c in wanted]
        absent = [c for c, f in zip(wanted, found) if f is None]
        if absent:
            return Status(rule, "skipped", f"column {', '.join(absent)} not in {rule.input_table}"), rule
        schema = schema_of(rule.input_table) or tables.file_schema(rule.input_table)
        types = {f.name: f.dataType for f in [*tables.file_schema(rule.input_table).fields, *schema.fields]}
        text = [c for c in found if not isinstance(types[c], NumericType)]
        if text:
            return Status(rule, "skipped", f"column {', '.join(text)} of {rule.input_table} holds no numbers"), rule
        return Status(rule, "ok"), replace(rule, columns=tuple(found), column=found[0] if found else None)
    if rule.check_name == CROSS:
        keys = shared_id_columns(cols, other)
        if rule.keys is not None:
            keys = [k for k in keys if k in rule.keys]
        if not keys:
            return Status(rule, "skipped", f"{rule.input_table} and {rule.other_table} share no id column"), rule
        return Status(rule, "ok"), replace(rule, keys=tuple(keys))
    if rule.check_name == TIME_CROSS and rule.date is None:
        if fnd.time_keys(cols, other) is None:
            return Status(rule, "skipped",
                          f"{rule.input_table} and {rule.other_table} share no product/location id "
                          "and _DT date column"), rule
        return Status(rule, "ok"), rule
    if rule.check_name in (TIME_CROSS, TIME_GAPS, COVERAGE):
        need = [(rule.input_table, cols, rule.date)]
        need.append((rule.other_table, other, rule.other_date))
        if rule.check_name == COVERAGE or rule.other_end is not None:
            need.append((rule.other_table, other, rule.other_end))
        for table, columns, c in need:
            if c is None or find_column(columns, c) is None:
                return Status(rule, "skipped", f"column {c} not in {table}"), rule
        ids = [k for k in (rule.keys or ("PRODUCT_ID", "LOCATION_ID"))]
        if any(k not in cols or k not in other for k in ids):
            return Status(rule, "skipped", f"{rule.input_table} and {rule.other_table} lack ids {ids}"), rule
        return Status(rule, "ok"), replace(rule, keys=tuple(ids))
    return Status(rule, "error", f"unknown check {rule.check_name}"), rule


def complete(rule: Rule) -> bool:
    """Whether a valid rule names all that its check needs; if not, it finds nothing."""
    return ((rule.threshold is not None or rule.check_name not in (VAL_RANGE, TIME_CROSS))
            and (bool(rule.columns) or rule.check_name != VAL_RANGE))


def hierarchy_levels_of(tables: TableSet, hierarchies: Mapping[str, str]) -> dict[str, int]:
    """Leaf level per dimension, from each hierarchy table's schema."""
    out = {}
    for dim, name in hierarchies.items():
        if tables.exists(name):
            out[dim] = leaf_level(tables.file_schema(name), dim)
    return out


def dated_sides(rule: Rule, t) -> tuple[DataFrame, DataFrame, fnd.TimeKeys | None]:
    """The two tables of a time rule and the keys to compare: the dates the
    rule names, as ``PERIOD_DT``, or all that both tables share."""
    a, b = t(rule.input_table), t(rule.other_table)
    if not rule.date:
        return a, b, fnd.time_keys(a.columns, b.columns)
    return (a.withColumn("PERIOD_DT", F.col(rule.date)), b.withColumn("PERIOD_DT", F.col(rule.other_date)),
            fnd.TimeKeys(tuple(rule.keys), ("PERIOD_DT",)))


def reverses(a: Rule, b: Rule) -> bool:
    """Whether two time rules compare the same keys in opposite directions."""
    return (a.check_name == b.check_name and a.input_table == b.other_table and a.other_table == b.input_table
            and (a.date, a.other_date, a.other_end) == (b.other_date, b.date, None) and a.keys == b.keys)


def gap_findings(presence: DataFrame, keys: fnd.TimeKeys, rule: Rule, side: int) -> DataFrame:
    """The dated keys that only one side of ``presence`` has."""
    return _dated(presence.where(F.col("__mask") == side).select(*keys.all), rule.input_table, rule.other_table,
                  f"Dates from {rule.input_table} missing in {rule.other_table}")


def _dated(df: DataFrame, a: str, b: str, warning: str) -> DataFrame:
    return df.select("*", F.lit(f"{a} && {b}").alias("INPUT_TABLE"),
                     F.lit(TIME_CROSS).alias("WARNING_TYPE"), F.lit(warning).alias("WARNING"))


def findings_of(rules: Sequence[Rule], tables: TableSet) -> list[DataFrame]:
    """Plan the findings of validated ``ok`` rules (lazy frames)."""
    cache: dict[str, DataFrame] = {}

    def t(name: str) -> DataFrame:
        if name not in cache:
            cache[name] = tables.read(name)
        return cache[name]

    out: list[DataFrame] = []
    # Value range: one scan per (table, threshold) for all its columns.
    groups: dict[tuple[str, float], list[str]] = {}
    for r in rules:
        if r.check_name == VAL_RANGE:
            cols = groups.setdefault((r.input_table, float(r.threshold)), [])
            cols.extend(r.columns or (r.column,))
    for (table, th), cols in groups.items():
        out.append(fnd.value_range(t(table), table, cols, th))
    # Cross consistency: one grouped union per key set.
    pairs = [fnd.Pair(r.input_table, r.other_table, tuple(r.keys)) for r in rules if r.check_name == CROSS]
    if pairs:
        names = {n for p in pairs for n in (p.a, p.b)}
        cross = fnd.cross_consistency({n: t(n) for n in names}, pairs)
        if cross is not None:
            out.append(cross)
    out += _time_findings([r for r in rules if r.check_name in (TIME_GAPS, TIME_CROSS)], t)
    out += _coverage_findings([r for r in rules if r.check_name == COVERAGE], t)
    return out


@dataclass(frozen=True)
class CoveragePlan:
    """Coverage rules with the same ids, which share one sweep over the days of
    all their tables."""

    ids: tuple[str, ...]
    facts: list[tuple[str, str]]
    intervals: list[tuple[str, str, str]]
    pairs: list[tuple[int, int, str, str]]

    def events(self, t) -> DataFrame:
        """The events of all tables; ``t`` gives a table by name."""
        return fnd.coverage_events([(t(n), d) for n, d in self.facts], [(t(n), s, e) for n, s, e in self.intervals], self.ids)


def coverage_plans(rules: Sequence[Rule]) -> list[CoveragePlan]:
    plans: dict[tuple, CoveragePlan] = {}
    for r in rules:
        plan = plans.setdefault(tuple(r.keys), CoveragePlan(tuple(r.keys), [], [], []))
        places = []
        for known, entry in ((plan.facts, (r.input_table, r.date)),
                             (plan.intervals, (r.other_table, r.other_date, r.other_end))):
            if entry not in known:
                known.append(entry)
            places.append(known.index(entry))
        plan.pairs.append((*places, r.input_table, r.other_table))
    return list(plans.values())


def _coverage_findings(rules: Sequence[Rule], t) -> list[DataFrame]:
    return [fnd.coverage_findings(fnd.day_changes(p.events(t), p.ids), p.ids, p.pairs) for p in coverage_plans(rules)]


def _time_findings(rules: Sequence[Rule], t, late: Mapping[str, str] = MappingProxyType({}),
                   view=lambda presence: presence) -> list[DataFrame]:
    """Findings of time-gap and time cross-consistency rules.  A rule and its
    reverse (thresholds may differ) share one presence aggregation of the
    pair's keys: keys only in the first table are one direction's gaps, keys
    only in the second the other's.  ``view`` is applied to each presence table,
    where ``late`` gives the conditions for late rows."""
    out, done = [], set()
    for i, r in enumerate(rules):
        if i in done:
            continue
        done.add(i)
        if r.other_end:
            out.append(fnd.interval_time_findings(t(r.input_table), t(r.other_table), r.input_table, r.other_table,
                                                  r.threshold, r.keys, r.date, r.other_date, r.other_end))
            continue
        a, b, keys = dated_sides(r, t)
        if keys is None:
            continue
        presence = view(fnd.gap_presence(a, b, keys.all, late=(late.get(r.input_table), late.get(r.other_table))))
        directions = [(r, 1)]
        back = next((j for j, q in enumerate(rules) if j not in done and reverses(q, r)), None)
        if back is not None:
            done.add(back)
            directions.append((rules[back], 2))
        for rule, side in directions:
            out.append(gap_findings(presence, keys, rule, side) if rule.check_name == TIME_GAPS else
                       fnd.time_findings(presence, keys, rule.input_table, rule.other_table, float(rule.threshold), side=side))
    return out


@dataclass
class SuiteResult:
    issues: DataFrame
    statuses: list[Status]

    def status_frame(self, spark: SparkSession) -> DataFrame:
        return rule_status_frame(spark, self.statuses)


class RuleError(ValueError):
    """A rule that cannot run, raised by a strict suite."""


def run_suite(spark: SparkSession, tables: TableSet, rules: Sequence[Rule],
              hierarchies: Mapping[str, str] = DEFAULT_HIERARCHIES,
              time_level: str | None = None, strict: bool = False) -> SuiteResult:
    """Validate every rule, plan the ``ok`` ones and return the canonical
    issue table (lazy) with each rule's status.

    With ``strict`` a rule that is not ``ok`` raises ``RuleError`` instead of
    being reported and left out.
    """
    statuses, planned = [], []
    for r in rules:
        st, resolved = validate(r, tables)
        if strict and st.status != "ok":
            raise RuleError(f"{r.check_name} on {r.input_table}: {st.status} ({st.reason})")
        statuses.append(st)
        if st.status == "ok" and complete(resolved):
            planned.append(resolved)
    levels = hierarchy_levels_of(tables, hierarchies)
    parts = [canonical_issues(f, levels, time_level) for f in findings_of(planned, tables)]
    issues = fnd.union_all(parts) if parts else canonical_issues(empty_issues(spark), levels)
    return SuiteResult(issues, statuses)


def suite_changes(spark: SparkSession, tables: TableSet, rules: Sequence[Rule], table: str, late: str,
                  hierarchies: Mapping[str, str] = DEFAULT_HIERARCHIES) -> DataFrame:
    """What the ``late`` rows of ``table`` (an SQL condition) changed in the
    issues of ``rules``; see ``operators.issues.issue_changes``.

    Rules that don't read the table find the same either way and are left out.
    The others aggregate their keys once, with a bit for keys that only late
    rows have, and both runs are read from that.
    """
    plan = []
    for rule in rules:
        status, resolved = validate(rule, tables)
        if status.status == "ok" and complete(resolved) and table in (rule.input_table, rule.other_table):
            plan.append(resolved)
    levels = hierarchy_levels_of(tables, hierarchies)
    cross = [fnd.Pair(r.input_table, r.other_table, tuple(r.keys)) for r in plan if r.check_name == CROSS]
    timed = [r for r in plan if r.check_name in (TIME_GAPS, TIME_CROSS) and r.other_end is None]
    # Rows or intervals of their own: these few rules do run on both states.
    others = [r for r in plan if r.check_name in (VAL_RANGE, COVERAGE) or r.other_end is not None]
    early = replace(tables, where={**tables.where, table: f"NOT ({late})"})

    runs = []
    for view, state in ((fnd.without_late, early), (fnd.with_late, tables)):
        found = findings_of(others, state)
        if cross:
            key_sets = fnd.plan_key_sets(cross)
            frames = {n: tables.read(n) for ks in key_sets for n in ks.bits}
            presence = fnd.presence_of(fnd.presence_events(frames, key_sets, {table: late}), key_sets)
            types = fnd.key_types({n: df.schema for n, df in frames.items()}, key_sets)
            if all(c in DIMENSION_IDS and t == "bigint" for c, t in types.items()):
                # No two keys make the same issue, so unchanged keys change no issue.
                presence = fnd.changed_by_late(presence)
            found.append(fnd.orphans_from_presence(view(presence), key_sets))
        found += _time_findings(timed, tables.read, {table: late}, view)
        runs.append(fnd.union_all([canonical_issues(f, levels) for f in found] or [empty_issues(spark)]))
    return issue_changes(*runs)


def rule_status_frame(spark: SparkSession, statuses: Sequence[Status]) -> DataFrame:
    rows = [(s.rule.check_id, s.rule.check_name, s.rule.input_table, s.status, s.reason) for s in statuses]
    return spark.createDataFrame(
        rows, "CHECK_ID BIGINT, CHECK_NAME STRING, INPUT_TABLE STRING, STATUS STRING, REASON STRING")


def write_issue_table(issues: DataFrame, path: str) -> DataFrame:
    """Write the issue table (Parquet) and return it read back."""
    issues.write.parquet(path)
    return issues.sparkSession.read.parquet(path)
