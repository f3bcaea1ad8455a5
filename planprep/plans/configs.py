"""Rule sets: the demo configuration, the full standard set, and rules read
from a parameter table."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planprep.plans.suite import COVERAGE, CROSS, DIMENSION_IDS, TIME_CROSS, TIME_GAPS, VAL_RANGE, Rule

SELL_OUT_MEASURES = ("ORDER_QTY", "ORDER_AMOUNT", "SHIPMENTS_QTY", "SHIPMENTS_AMOUNT",
                     "INVOICE_QTY", "INVOICE_AMOUNT", "RETURNS_QTY", "RETURNS_AMOUNT")


def demo_rules() -> list[Rule]:
    """Negative prices in price and promo; keys across sell-out, price and
    stock in all six ordered pairs; time consistency between sell-out and
    stock in both directions with threshold 2."""
    rules = [Rule(VAL_RANGE, "in_price", column="PRICE", threshold=0),
             Rule(VAL_RANGE, "in_promo", column="PROMO_PRICE", threshold=0)]
    rules += [Rule(CROSS, a, other_table=b) for a, b in permutations(["in_sell_out", "in_price", "in_stock"], 2)]
    rules += [Rule(TIME_CROSS, "in_sell_out", other_table="in_stock", threshold=2),
              Rule(TIME_CROSS, "in_stock", other_table="in_sell_out", threshold=2)]
    return rules


STANDARD_KEY_TABLES = ("in_sales", "in_stock", "in_price", "in_product", "in_location",
                       "in_customer", "in_distr_channel")
TABLE_DATES = {"in_sales": "PERIOD_DT", "in_stock": "PERIOD_START_DT"}
INTERVALS = {"in_price": ("PERIOD_START_DT", "PERIOD_END_DT"), "in_assort_matrix": ("START_DT", "END_DT")}


def standard_rules() -> list[Rule]:
    """The full check set of the planning data specification.

    Negative values in price, promo, sales, sell-out (all quantities and
    amounts), sell-in and stock; the four dimension ids across seven tables in
    all 42 ordered pairs; sales against stock in both directions at
    product-location-day grain (a sales date matches the stock day); and
    sales and stock days that no price or assortment interval covers.
    """
    rules = [Rule(VAL_RANGE, "in_price", column="PRICE", threshold=0),
             Rule(VAL_RANGE, "in_promo", column="PROMO_PRICE", threshold=0),
             Rule(VAL_RANGE, "in_sales", column="SALES_QTY", threshold=0),
             Rule(VAL_RANGE, "in_sell_out", column=SELL_OUT_MEASURES[0], columns=SELL_OUT_MEASURES, threshold=0),
             Rule(VAL_RANGE, "in_sell_in", column="ORDERS_QTY", threshold=0),
             Rule(VAL_RANGE, "in_stock", column="STOCK_QTY", threshold=0)]
    rules += [Rule(CROSS, a, other_table=b, keys=DIMENSION_IDS)
              for a, b in permutations(STANDARD_KEY_TABLES, 2)]
    rules += [Rule(TIME_GAPS, "in_sales", other_table="in_stock", date="PERIOD_DT", other_date="PERIOD_START_DT"),
              Rule(TIME_GAPS, "in_stock", other_table="in_sales", date="PERIOD_START_DT", other_date="PERIOD_DT")]
    for fact in ("in_sales", "in_stock"):
        for iv in ("in_price", "in_assort_matrix"):
            s, e = INTERVALS[iv]
            rules.append(Rule(COVERAGE, fact, other_table=iv, date=TABLE_DATES[fact], other_date=s, other_end=e))
    return rules


def rules_from_parameters(parameters: DataFrame, client: str) -> list[Rule]:
    """Rules of one client from a parameter table
    (check_id, check_name, client, input_table, var_name, var_value).

    Values are trimmed; repeated parameter rows change nothing.  A check_id
    whose rows disagree (two input tables, or two values for one variable)
    becomes a rule with a ``problem``, which validation reports as an error.
    Variables are ``column``, ``other_table``, ``threshold`` and, for time
    checks, ``date``, ``other_date`` and ``other_end`` (the columns to compare).
    The table is configuration, a few rows per rule, so its rows for one
    client are the one thing brought to the driver.
    """
    rows = (parameters.where(F.trim(F.col("client")) == client)
            .select("check_id", F.trim("check_name").alias("check_name"),
                    F.trim("input_table").alias("input_table"),
                    F.lower(F.trim("var_name")).alias("var_name"), F.trim("var_value").alias("var_value"))
            .distinct().orderBy("check_id", "var_name", "var_value").collect())
    by_id: dict[int, dict] = {}
    for r in rows:
        spec = by_id.setdefault(r["check_id"], {"heads": set(), "vars": {}})
        spec["heads"].add((r["check_name"], r["input_table"]))
        spec["vars"].setdefault(r["var_name"], set()).add(r["var_value"])
    rules = []
    for check_id, spec in sorted(by_id.items()):
        check_name, input_table = sorted(spec["heads"])[0]
        values = {k: sorted(v)[0] for k, v in spec["vars"].items()}
        conflicts = [k for k, v in spec["vars"].items() if len(v) > 1]
        problem = None
        if len(spec["heads"]) > 1:
            problem = "conflicting check names or input tables for one check_id"
        elif conflicts:
            problem = f"conflicting values for {', '.join(sorted(conflicts))}"
        th = values.get("threshold")
        try:
            th = float(th) if th is not None else None
        except ValueError:
            th = None
        rules.append(Rule(check_name, input_table, column=values.get("column"),
                          other_table=values.get("other_table"), threshold=th, check_id=check_id,
                          date=values.get("date"), other_date=values.get("other_date"),
                          other_end=values.get("other_end"),
                          problem=problem))
    return rules
