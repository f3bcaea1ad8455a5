"""Data-quality jobs over the planning input tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from itertools import permutations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from planprep.functions.roles import shared_id_columns
from planprep.operators import findings as fnd
from planprep.operators import issues as iss
from planprep.operators import sketches
from planprep.operators.price_conflicts import price_conflicts
from planprep.operators.upsert import SELL_OUT_KEYS, latest_versions, visible
from planprep.plans.configs import SELL_OUT_MEASURES, demo_rules, rules_from_parameters, standard_rules
from planprep.plans.issue_table import IssueTable
from planprep.plans.suite import (
    DEFAULT_HIERARCHIES,
    DIMENSION_IDS,
    hierarchy_levels_of,
    rule_status_frame,
    run_suite,
    suite_changes,
    validate,
    write_issue_table,
)
from planprep.session import run_folder
from planprep.sources.schemas import REQUIRED_TABLES, issue_schema, schema_of
from planprep.sources.tables import TableSet, ensure_tables, load_csv, read_csv, write_csv
from planprep.functions.text import parse_day_month_year, parse_stamp
from planprep.sources.typed import (
    PROMO_DATES,
    PROMO_STAMPS,
    hierarchy_typed,
    promo_typed,
    promo_unparsed_counts,
)

log = logging.getLogger(__name__)

RULE_CLIENT = "north_cpg"


def _tables(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(spark, folder)


# ---------------------------------------------------------------- orphan keys

def _orphans(spark: SparkSession, folder: str, a: str, b: str) -> DataFrame:
    t = _tables(spark, folder)
    da, db = t.read(a), t.read(b)
    keys = shared_id_columns(da.columns, db.columns)
    return fnd.cross_consistency_pair(da, db, a, b, keys).select(*keys, "INPUT_TABLE", "WARNING_TYPE", "WARNING")


def orphan_keys_sell_out_price(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-out key combinations with no planned price row of the same ids."""
    return _orphans(spark, folder, "in_sell_out", "in_price")


def orphan_keys_price_sell_out(spark: SparkSession, folder: str) -> DataFrame:
    """Price key combinations that never occur in sell-out."""
    return _orphans(spark, folder, "in_price", "in_sell_out")


def orphan_keys_sell_out_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-out product-location pairs with no stock row."""
    return _orphans(spark, folder, "in_sell_out", "in_stock")


def orphan_keys_stock_sell_out(spark: SparkSession, folder: str) -> DataFrame:
    """Stock product-location pairs that never occur in sell-out."""
    return _orphans(spark, folder, "in_stock", "in_sell_out")


def orphan_keys_promo_sell_out(spark: SparkSession, folder: str) -> DataFrame:
    """Promo key combinations, promo id included, absent from sell-out."""
    return _orphans(spark, folder, "in_promo", "in_sell_out")


def _cross(spark: SparkSession, folder: str, names, restrict=None) -> DataFrame:
    t = _tables(spark, folder)
    frames = {n: t.read(n) for n in names}
    pairs = fnd.plan_pairs({n: f.columns for n, f in frames.items()}, list(permutations(names, 2)), restrict)
    out = fnd.cross_consistency(frames, pairs)
    have = set(out.columns)
    return out.select(*[F.col(c) if c in have else F.lit(None).cast("long").alias(c) for c in DIMENSION_IDS],
                      "INPUT_TABLE", "WARNING_TYPE", "WARNING")


def cross_consistency_demo(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan keys across sell-out, price and stock in all six ordered pairs."""
    return _cross(spark, folder, ["in_sell_out", "in_price", "in_stock"])


def cross_consistency_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan dimension ids across seven tables in all 42 ordered pairs."""
    names = ["in_sales", "in_stock", "in_price", "in_product", "in_location", "in_customer", "in_distr_channel"]
    return _cross(spark, folder, names, restrict=DIMENSION_IDS)


# ---------------------------------------------------------------- dimension ids

def sell_out_dimension_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-out dimension ids that their hierarchy does not hold, with the
    number of sell-out rows carrying each."""
    t = _tables(spark, folder)
    checks = [("PRODUCT_ID", t.read("in_product"), "PRODUCT_ID"),
              ("LOCATION_ID", t.read("in_location"), "LOCATION_ID"),
              ("LOCATION_TO_ID", t.read("in_location"), "LOCATION_ID"),
              ("CUSTOMER_ID", t.read("in_customer"), "CUSTOMER_ID"),
              ("DISTR_CHANNEL_ID", t.read("in_distr_channel"), "DISTR_CHANNEL_ID")]
    return iss.ids_missing_from_hierarchy(t.read("in_sell_out"), checks)


def forecast_orphan_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast hierarchy node ids that the hierarchies do not hold, with the
    number of forecast rows carrying each."""
    t = _tables(spark, folder)
    checks = [("PRODUCT_LVL_ID6", t.read("in_product"), "PRODUCT_LVL_ID6"),
              ("LOCATION_LVL_ID6", t.read("in_location"), "LOCATION_ID"),
              ("CUSTOMER_LVL_ID4", t.read("in_customer"), "CUSTOMER_LVL_ID4"),
              ("DISTR_CHANNEL_LVL_ID2", t.read("in_distr_channel"), "DISTR_CHANNEL_ID")]
    return iss.ids_missing_from_hierarchy(t.read("agg_hyb_fcst"), checks, id_col="NODE_ID")


# ---------------------------------------------------------------- value range

def _value_range(spark: SparkSession, folder: str, table: str, columns) -> DataFrame:
    return fnd.value_range(_tables(spark, folder).read(table), table, columns, 0)


def value_range_price(spark: SparkSession, folder: str) -> DataFrame:
    """Planned prices below zero, tagged."""
    return _value_range(spark, folder, "in_price", ["PRICE"])


def value_range_promo_price(spark: SparkSession, folder: str) -> DataFrame:
    """Promo prices below zero, tagged (date texts kept as stored)."""
    return _value_range(spark, folder, "in_promo", ["PROMO_PRICE"])


def value_range_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Negative daily unit sales, tagged."""
    return _value_range(spark, folder, "in_sales", ["SALES_QTY"])


def value_range_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Negative stock quantities, tagged."""
    return _value_range(spark, folder, "in_stock", ["STOCK_QTY"])


def value_range_sell_out(spark: SparkSession, folder: str) -> DataFrame:
    """Negative sell-out quantities and amounts, one row per value."""
    return _value_range(spark, folder, "in_sell_out", list(SELL_OUT_MEASURES))


def value_range_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Negative forecast measures, one row per value."""
    return _value_range(spark, folder, "agg_hyb_fcst",
                        ["VF_FORECAST_VALUE", "ML_FORECAST_VALUE", "HYBRID_FORECAST_VALUE"])


# ---------------------------------------------------------------- time checks

PLD = ["PRODUCT_ID", "LOCATION_ID", "PERIOD_DT"]


def _gaps(spark: SparkSession, folder: str, a: str, b: str, a_date="PERIOD_DT", b_date="PERIOD_DT") -> DataFrame:
    t = _tables(spark, folder)
    da = t.read(a).select("PRODUCT_ID", "LOCATION_ID", F.col(a_date).alias("PERIOD_DT"))
    db = t.read(b).select("PRODUCT_ID", "LOCATION_ID", F.col(b_date).alias("PERIOD_DT"))
    return fnd.time_gaps(da, db, PLD)


def time_gaps_sales_sell_out(spark: SparkSession, folder: str) -> DataFrame:
    """Product-location-days in sales but absent from sell-out."""
    return _gaps(spark, folder, "in_sales", "in_sell_out")


def time_gaps_sell_out_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Product-location-days in sell-out but absent from sales."""
    return _gaps(spark, folder, "in_sell_out", "in_sales")


def time_gaps_sales_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Product-location-days with sales but no stock record that day."""
    return _gaps(spark, folder, "in_sales", "in_stock", b_date="PERIOD_START_DT")


def time_gaps_stock_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Product-location-days with a stock record but no sales row."""
    return _gaps(spark, folder, "in_stock", "in_sales", a_date="PERIOD_START_DT")


def time_gaps_sales_stock_by_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Sales dates missing from stock at product-date and location-date grain."""
    t = _tables(spark, folder)
    sales = t.read("in_sales")
    stock = t.read("in_stock").withColumnRenamed("PERIOD_START_DT", "PERIOD_DT")
    product = fnd.time_gaps(sales, stock, ["PRODUCT_ID", "PERIOD_DT"])
    location = fnd.time_gaps(sales, stock, ["LOCATION_ID", "PERIOD_DT"])
    return (product.select(F.lit("product_date").alias("GRAIN"), "PRODUCT_ID",
                           F.lit(None).cast("long").alias("LOCATION_ID"), "PERIOD_DT")
            .unionByName(location.select(F.lit("location_date").alias("GRAIN"),
                                         F.lit(None).cast("long").alias("PRODUCT_ID"), "LOCATION_ID", "PERIOD_DT")))


def missing_share_sales_sell_out(spark: SparkSession, folder: str) -> DataFrame:
    """Share of distinct product-location-days the other table lacks, both ways."""
    t = _tables(spark, folder)
    return fnd.missing_share_both_ways(t.read("in_sales"), t.read("in_sell_out"), "in_sales", "in_sell_out",
                                       PLD, 2)


def missing_share_by_key_sales_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Sales series whose days lack stock records in more than 25% of cases."""
    t = _tables(spark, folder)
    sales = t.read("in_sales")
    stock = t.read("in_stock").withColumnRenamed("PERIOD_START_DT", "PERIOD_DT")
    return fnd.missing_share_by_key(sales, stock, ["PRODUCT_ID", "LOCATION_ID"], "PERIOD_DT", 25)


def rare_keys_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales product-location series seen on two or fewer distinct days."""
    return fnd.rare_keys(_tables(spark, folder).read("in_sales"), ["PRODUCT_ID", "LOCATION_ID"], "PERIOD_DT", 2)


def rare_keys_sell_out(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-out product-location series seen on two or fewer distinct days."""
    return fnd.rare_keys(_tables(spark, folder).read("in_sell_out"), ["PRODUCT_ID", "LOCATION_ID"],
                         "PERIOD_DT", 2)


def time_cross_consistency_sales_sell_out(spark: SparkSession, folder: str) -> DataFrame:
    """Gap and rare-id findings between sales and sell-out, both ways, threshold 2."""
    t = _tables(spark, folder)
    sales = t.read("in_sales").select(*PLD)
    sell_out = t.read("in_sell_out").select(*PLD)
    out = fnd.time_cross_consistency_both_ways(sales, sell_out, "in_sales", "in_sell_out", 2)
    return out.select(*PLD, "INPUT_TABLE", "INPUT_VALUE", "WARNING_TYPE", "WARNING")


def _coverage(spark: SparkSession, folder: str, fact: str, date: str, intervals: str,
              start: str, end: str) -> DataFrame:
    t = _tables(spark, folder)
    return fnd.uncovered_dates(t.read(fact), t.read(intervals), ["PRODUCT_ID", "LOCATION_ID"], date, start, end)


def duplicate_day_records(spark: SparkSession, folder: str) -> DataFrame:
    """Days that sales, stock or sell-out record more than once for one key:
    mere repeats (one version) or records that differ."""
    t = _tables(spark, folder)
    keys = {"in_sales": PLD, "in_stock": PLD, "in_sell_out": SELL_OUT_KEYS}
    parts = []
    for name, key in keys.items():
        rows = t.read(name)
        if name == "in_stock":
            rows = rows.withColumnRenamed("PERIOD_START_DT", "PERIOD_DT")
        found = fnd.repeated_keys(rows.where("PERIOD_DT IS NOT NULL"), key, ignore=["MODIFIED_DTTM"])
        parts.append(found.select(F.lit(name).alias("INPUT_TABLE"), *[
            F.col(c) if c in key else F.lit(None).cast("long").alias(c) for c in SELL_OUT_KEYS], "ROW_COUNT", "VERSION_COUNT"))
    return fnd.union_all(parts)


def price_conflict_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which different prices are planned for one product, place,
    customer, channel and price type."""
    series = ["PRODUCT_ID", "LOCATION_ID", "CUSTOMER_ID", "DISTR_CHANNEL_ID", "PRICE_TYPE"]
    return price_conflicts(_tables(spark, folder).read("in_price"), series)


def interval_coverage_sales_price(spark: SparkSession, folder: str) -> DataFrame:
    """Sales product-location-days that no planned price interval covers."""
    return _coverage(spark, folder, "in_sales", "PERIOD_DT", "in_price", "PERIOD_START_DT", "PERIOD_END_DT")


def interval_coverage_stock_price(spark: SparkSession, folder: str) -> DataFrame:
    """Stock product-location-days that no planned price interval covers."""
    return _coverage(spark, folder, "in_stock", "PERIOD_START_DT", "in_price", "PERIOD_START_DT", "PERIOD_END_DT")


def interval_coverage_sales_assortment(spark: SparkSession, folder: str) -> DataFrame:
    """Sales product-location-days that no assortment listing covers."""
    return _coverage(spark, folder, "in_sales", "PERIOD_DT", "in_assort_matrix", "START_DT", "END_DT")


def interval_coverage_stock_assortment(spark: SparkSession, folder: str) -> DataFrame:
    """Stock product-location-days that no assortment listing covers."""
    return _coverage(spark, folder, "in_stock", "PERIOD_START_DT", "in_assort_matrix", "START_DT", "END_DT")


# ---------------------------------------------------------------- approximate

def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct product-location-days per daily table."""
    t = _tables(spark, folder)
    parts = []
    for name, date in (("in_sales", "PERIOD_DT"), ("in_stock", "PERIOD_START_DT"), ("in_sell_out", "PERIOD_DT")):
        est = sketches.approx_distinct(t.read(name), ["PRODUCT_ID", "LOCATION_ID", date])
        parts.append(est.select(F.lit(name).alias("TABLE_NAME"), "APPROX_KEYS"))
    return fnd.union_all(parts)


def approx_missing_share(spark: SparkSession, folder: str) -> DataFrame:
    """Theta-sketch estimate of the missing shares between sales and sell-out."""
    t = _tables(spark, folder)
    est = sketches.approx_gaps(t.read("in_sales"), t.read("in_sell_out"), PLD)

    def row(label: str, total: str, gaps: str):
        return est.select(F.lit(label).alias("INPUT_TABLE"), F.col(total).alias("APPROX_TOTAL_KEYS"),
                          F.col(gaps).alias("APPROX_GAP_KEYS"),
                          F.try_divide(F.lit(100.0) * F.col(gaps), F.col(total)).alias("APPROX_MISSING_PCT"))

    return row("in_sales && in_sell_out", "A_KEYS", "A_NOT_B").unionByName(
        row("in_sell_out && in_sales", "B_KEYS", "B_NOT_A"))


# ---------------------------------------------------------------- suites

def _write(spark: SparkSession, issues: DataFrame, job: str) -> DataFrame:
    return write_issue_table(issues, f"{run_folder(spark, job)}/data_quality_output")


def _log_statuses(statuses) -> None:
    for s in statuses:
        log.info("rule %s %s on %s: %s%s", s.rule.check_id, s.rule.check_name, s.rule.input_table,
                 s.status, f" ({s.reason})" if s.reason else "")


def demo_issues(spark: SparkSession, folder: str) -> DataFrame:
    """The demo suite's canonical issue table, lazily (no write)."""
    result = run_suite(spark, _tables(spark, folder), demo_rules())
    _log_statuses(result.statuses)
    return result.issues


def dq_demo_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Demo configuration: negative prices, keys across sell-out, price and
    stock, time consistency of sell-out and stock; writes and returns the
    canonical issue table ``data_quality_output``."""
    return _write(spark, demo_issues(spark, folder), "dq_demo_suite")


def dq_standard_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The specification's full check set as one canonical issue table."""
    result = run_suite(spark, _tables(spark, folder), standard_rules())
    _log_statuses(result.statuses)
    return _write(spark, result.issues, "dq_standard_checks")


def dq_issue_changes(spark: SparkSession, folder: str, since: str = "2024-07-01 00:00:00Z") -> DataFrame:
    """What the sell-out loads from ``since`` on changed: the demo suite's
    issues that they brought up or resolved."""
    return suite_changes(spark, _tables(spark, folder), demo_rules(), "in_sell_out", f"MODIFIED_DTTM >= TIMESTAMP '{since}'")


def _client_rules(spark: SparkSession, folder: str, client: str):
    t = _tables(spark, folder)
    return t, rules_from_parameters(t.read("dq_parameters"), client)


def rule_table_issues(spark: SparkSession, folder: str, client: str = RULE_CLIENT) -> DataFrame:
    t, rules = _client_rules(spark, folder, client)
    result = run_suite(spark, t, rules)
    _log_statuses(result.statuses)
    return result.issues


def parameter_run(spark: SparkSession, folder: str, parameters: DataFrame, client: str,
                  check_ids: Collection[int] | None = None) -> DataFrame:
    """Run one client's checks, or those of ``check_ids`` only, from any
    parameter table; writes and returns their canonical issue table."""
    rules = [r for r in rules_from_parameters(parameters, client) if check_ids is None or r.check_id in check_ids]
    result = run_suite(spark, _tables(spark, folder), rules)
    _log_statuses(result.statuses)
    return _write(spark, result.issues, "parameter_run")


def dq_rule_table_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the checks the parameter table configures for one client; writes
    and returns that client's canonical issue table."""
    return _write(spark, rule_table_issues(spark, folder, RULE_CLIENT), "dq_rule_table_run")


def dq_rule_table_run_lakeside_retail(spark: SparkSession, folder: str) -> DataFrame:
    """The same for the second client, with that client's thresholds."""
    return _write(spark, rule_table_issues(spark, folder, "lakeside_retail"), "dq_rule_table_run_lakeside_retail")


def dq_rule_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every configured rule of one client: ok, skipped or error."""
    t, rules = _client_rules(spark, folder, RULE_CLIENT)
    return rule_status_frame(spark, [validate(r, t)[0] for r in rules])


def canonical_issues_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """The rule-table issues with each date moved to the Monday of its week."""
    return iss.to_period_start(rule_table_issues(spark, folder, RULE_CLIENT), "W.2")


def issue_union(spark: SparkSession, folder: str) -> DataFrame:
    """Negative-price rows and sell-out keys missing from price, appended by
    column name."""
    return fnd.union_all([value_range_price(spark, folder), orphan_keys_sell_out_price(spark, folder)])


def hierarchy_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-consistency findings with leaf ids relabelled as hierarchy levels."""
    levels = hierarchy_levels_of(_tables(spark, folder), DEFAULT_HIERARCHIES)
    return iss.hierarchy_levels(cross_consistency_demo(spark, folder), levels)


# ---------------------------------------------------------------- reports

# Each report runs the demo suite, or takes its figures from the summary that is
# stored with the issue table in the folder ``stored`` (see ``plans.issue_table``).

def _counted(spark: SparkSession, folder: str, stored: str | None) -> DataFrame:
    return IssueTable(spark, stored).counts() if stored else demo_issues(spark, folder)


def _shown(spark: SparkSession, folder: str, stored: str | None) -> DataFrame:
    return IssueTable(spark, stored).first() if stored else demo_issues(spark, folder)


def issues_by_type(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    return iss.issues_by_type(_counted(spark, folder, stored))


def issues_by_table(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    return iss.issues_by_table(_counted(spark, folder, stored))


def issue_severity(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    return iss.issue_severity(_counted(spark, folder, stored))


def dq_issue_summary(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    return iss.issue_summary(_counted(spark, folder, stored), [fnd.VAL_RANGE, fnd.CROSS, fnd.TIME_CROSS])


def top_issue_tables(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    return iss.top_issue_tables(_counted(spark, folder, stored), 5)


def issue_samples(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    return iss.issue_samples(_shown(spark, folder, stored), 3)


def issue_preview(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    return iss.issue_preview(_shown(spark, folder, stored), 10)


def issue_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the demo issue table as headed CSV, read it back with the
    canonical schema, check the round trip and return what was read."""
    issues = dq_demo_suite(spark, folder)
    path = f"{run_folder(spark, 'issue_csv_export')}/data_quality_output_csv"
    write_csv(issues, path)
    back = read_csv(spark, path, issue_schema())
    mismatched = multiset_difference(issues, back)
    if mismatched:
        raise AssertionError(f"CSV round trip changed {mismatched} rows")
    return back


def multiset_difference(a: DataFrame, b: DataFrame) -> int:
    """How many row occurrences differ between two frames of equal schema:
    one grouped union with a signed count per side."""
    cols = a.columns
    signed = (a.select(*cols, F.lit(1).alias("__n"))
              .unionByName(b.select(*cols, F.lit(-1).alias("__n"))))
    diff = signed.groupBy(*cols).agg(F.sum("__n").alias("__n")).where(F.col("__n") != 0)
    return int(diff.agg(F.coalesce(F.sum(F.abs("__n")), F.lit(0))).first()[0])


# ---------------------------------------------------------------- loads

def promo_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Promo rows with dates and stamps parsed, written as a typed table.

    The count of non-null texts that fail to parse is observed per column
    while the table is written (one pass) and logged; the rows are kept with
    null dates.
    """
    raw = _tables(spark, folder).read("in_promo")
    seen = Observation("promo_parse")
    parsers = {c: parse_day_month_year for c in PROMO_DATES}
    parsers.update({c: parse_stamp for c in PROMO_STAMPS})
    observed = raw.observe(seen, *[F.count_if(F.col(c).isNotNull() & parse(F.col(c)).isNull()).alias(c)
                                   for c, parse in parsers.items()])
    out = f"{run_folder(spark, 'promo_typed_load')}/in_promo_typed"
    promo_typed(observed).write.parquet(out)
    for column, bad in seen.get.items():
        log.info("in_promo.%s: %d values do not parse", column, bad)
    return spark.read.parquet(out)


def promo_date_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per promo date or stamp column, the count of non-null texts that do
    not parse."""
    return promo_unparsed_counts(_tables(spark, folder).read("in_promo"))


def sell_out_csv_load(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Load sell-out deliveries (headed CSV) into one typed table.

    Columns that a delivery lacks and cells that do not parse are logged; they
    are null in the table and cost no row.
    """
    target = f"{run_folder(spark, 'sell_out_csv_load')}/in_sell_out"
    report = load_csv(spark, paths, schema_of("in_sell_out"), target)
    for path, column, in_file, unreadable in report.where("NOT IN_FILE OR UNREADABLE > 0").collect():
        log.warning("%s: column %s %s", path, column, f"has {unreadable} unreadable cells" if in_file else "is missing")
    return spark.read.parquet(target)


def location_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Location hierarchy with upper-case names and typed stamps."""
    return hierarchy_typed(_tables(spark, folder).read("in_location"))


def customer_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Customer hierarchy with upper-case names and typed stamps."""
    return hierarchy_typed(_tables(spark, folder).read("in_customer"))


def sell_out_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the sell-out loads into a current-state table (latest version
    per business key, deletions applied); writes the state and returns the
    visible current rows."""
    rows = _tables(spark, folder).read("in_sell_out")
    state_path = f"{run_folder(spark, 'sell_out_upsert')}/sell_out_state"
    latest_versions(rows, SELL_OUT_KEYS).write.parquet(state_path)
    return visible(spark.read.parquet(state_path), SELL_OUT_KEYS)


def required_tables_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report which of the sixteen tables the checks rely on exist; the
    missing ones are created empty with their declared schemas in a fresh
    run folder (the input folder is only read)."""
    target = run_folder(spark, "required_tables")
    return ensure_tables(_tables(spark, folder), REQUIRED_TABLES, target).select("TABLE_NAME", "EXISTED")
