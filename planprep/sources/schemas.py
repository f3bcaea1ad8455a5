"""Declared schemas of the planning input tables.

Tables are read with these schemas instead of inferring types, so that an
empty or oddly typed file still yields the columns and types the checks
expect.  Hierarchy tables are built from their depth, because the number of
levels is a property of the client's master data.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql.types import StructType


def _hierarchy_ddl(dim: str, levels: int, names: dict[int, str] | None = None,
                   stamps: tuple[str, ...] = ("MODIFIED_DTTM",),
                   flag: str = "DELETE_FLG", extra_before_leaf: str = "") -> str:
    names = names or {}
    parts = []
    for i in range(1, levels + 1):
        label = names.get(i, dim)
        parts.append(f"`{dim}_LVL_ID{i}` BIGINT, `{label}_LVL_NM{i}` STRING, `{label}_LVL_DESC{i}` STRING")
    if extra_before_leaf:
        parts.append(extra_before_leaf)
    parts.append(f"`{dim}_ID` BIGINT, `{dim}_NM` STRING, `{dim}_DESC` STRING")
    parts.extend(f"`{s}` STRING" for s in stamps)
    parts.append(f"`{flag}` INT")
    return ", ".join(parts)


_DIMENSION_IDS = "PRODUCT_ID BIGINT, LOCATION_ID BIGINT, CUSTOMER_ID BIGINT, DISTR_CHANNEL_ID BIGINT"

DDL: dict[str, str] = {
    "in_product": _hierarchy_ddl("PRODUCT", 7, extra_before_leaf="parent_product_id BIGINT"),
    "in_location": _hierarchy_ddl("LOCATION", 5, stamps=("open_dttm", "close_dttm", "modified_dttm"),
                                  flag="delete_flg"),
    # The source system labels the name and description of customer levels
    # 1 and 2 as LOCATION_*; the declared schema keeps that spelling.
    "in_customer": _hierarchy_ddl("CUSTOMER", 5, names={1: "LOCATION", 2: "LOCATION"},
                                  stamps=("open_dttm", "close_dttm", "modified_dttm"), flag="delete_flg"),
    "in_distr_channel": _hierarchy_ddl("DISTR_CHANNEL", 1,
                                       stamps=("OPEN_DTTM", "CLOSE_DTTM", "MODIFIED_DTTM")),
    "in_sell_out": (
        f"{_DIMENSION_IDS}, LOCATION_TO_ID BIGINT, PERIOD_DT DATE, "
        "ORDER_QTY DOUBLE, ORDER_AMOUNT DOUBLE, SHIPMENTS_QTY DOUBLE, SHIPMENTS_AMOUNT DOUBLE, "
        "INVOICE_QTY DOUBLE, INVOICE_AMOUNT DOUBLE, RETURNS_QTY DOUBLE, RETURNS_AMOUNT DOUBLE, "
        "PROMO_FLG INT, PROMO_ID BIGINT, COST DOUBLE, MODIFIED_DTTM TIMESTAMP, DELETE_FLG INT"
    ),
    "in_sell_in": (
        f"{_DIMENSION_IDS}, PERIOD_DT DATE, ORDERS_QTY DOUBLE, ORDERS_AMOUNT DOUBLE, "
        "SHIPMENTS_QTY DOUBLE, SHIPMENTS_AMOUNT DOUBLE, INVOICES_QTY DOUBLE, INVOICES_AMOUNT DOUBLE, "
        "RETURNS_QTY DOUBLE, RETURNS_AMOUNT DOUBLE, PROMO_FLG INT, PROMO_ID BIGINT, COST DOUBLE, "
        "MODIFIED_DTTM STRING, DELETE_FLG INT"
    ),
    "in_sales": "PRODUCT_ID BIGINT, LOCATION_ID BIGINT, PERIOD_DT DATE, SALES_QTY DOUBLE",
    "in_stock": "PRODUCT_ID BIGINT, LOCATION_ID BIGINT, PERIOD_START_DT DATE, STOCK_QTY DOUBLE",
    "in_price": (
        f"{_DIMENSION_IDS}, PERIOD_START_DT DATE, PERIOD_END_DT DATE, PRICE DOUBLE, PRICE_TYPE INT"
    ),
    # Promo dates and stamps arrive as text; promo_typed() parses them.
    "in_promo": (
        f"PROMO_ID BIGINT, {_DIMENSION_IDS}, PERIOD_START_DT STRING, PERIOD_END_DT STRING, "
        "PROMO_PRICE DOUBLE, PROMO_TYPE INT, PROMO_MECHANICS STRING, MODIFIED_DTTM STRING, DELETE_FLG INT"
    ),
    "in_assort_matrix": (
        "LOCATION_ID BIGINT, PRODUCT_ID BIGINT, CUSTOMER_ID BIGINT, DISTR_CHANNEL_ID BIGINT, "
        "START_DT DATE, END_DT DATE, STATUS STRING"
    ),
    "agg_hyb_fcst": (
        "PRODUCT_LVL_ID6 BIGINT, LOCATION_LVL_ID6 BIGINT, CUSTOMER_LVL_ID4 BIGINT, "
        "DISTR_CHANNEL_LVL_ID2 BIGINT, PERIOD_DT DATE, PERIOD_END_DT DATE, SEGMENT_NAME STRING, "
        "DEMAND_TYPE INT, ASSORTMENT_TYPE STRING, VF_FORECAST_VALUE DOUBLE, ML_FORECAST_VALUE DOUBLE, "
        "HYBRID_FORECAST_VALUE DOUBLE"
    ),
    "in_product_attr": "PRODUCT_ID BIGINT, PRODUCT_ATTR_NAME STRING, PRODUCT_ATTR_VALUE STRING",
    "in_location_attr": "LOCATION_ID BIGINT, LOCATION_ATTR_NAME STRING, LOCATION_ATTR_VALUE STRING",
    "in_customer_attr": "CUSTOMER_ID BIGINT, CUSTOMER_ATTR_NAME STRING, CUSTOMER_ATTR_VALUE STRING",
    "in_distr_channel_attr": (
        "DISTR_CHANNEL_ID BIGINT, DISTR_CHANNEL_ATTR_NAME STRING, DISTR_CHANNEL_ATTR_VALUE STRING"
    ),
    # No layout is specified for promo attributes; they follow the other
    # attribute tables.
    "in_promo_attr": "PROMO_ID BIGINT, PROMO_ATTR_NAME STRING, PROMO_ATTR_VALUE STRING",
    "in_product_life": (
        "PRODUCT_ID BIGINT, LOCATION_LVL_ID BIGINT, CUSTOMER_LVL_ID BIGINT, DISTR_CHANNEL_LVL_ID BIGINT, "
        "PERIOD_START_DT DATE, PERIOD_END_DT DATE, PRODUCT_SUCCESSOR_ID BIGINT, RELATION_SHARE DOUBLE, "
        "PERIOD_TYPE STRING"
    ),
    "in_location_life": (
        "LOCATION_ID BIGINT, CUSTOMER_LVL_ID BIGINT, PRODUCT_LVL_ID BIGINT, DISTR_CHANNEL_LVL_ID BIGINT, "
        "PERIOD_START_DT DATE, PERIOD_END_DT DATE, LOCATION_SUCCESSOR_ID BIGINT, RELATION_SHARE DOUBLE, "
        "PERIOD_TYPE STRING"
    ),
    "in_customer_life": (
        "CUSTOMER_ID BIGINT, LOCATION_LVL_ID BIGINT, PRODUCT_LVL_ID BIGINT, DISTR_CHANNEL_LVL_ID BIGINT, "
        "PERIOD_START_DT DATE, PERIOD_END_DT DATE, CUSTOMER_SUCCESSOR_ID BIGINT, RELATION_SHARE DOUBLE, "
        "PERIOD_TYPE STRING"
    ),
    "dq_parameters": (
        "check_id BIGINT, check_name STRING, client STRING, input_table STRING, "
        "var_name STRING, var_value STRING"
    ),
}

# The tables a planning data store must hold before the checks run.
REQUIRED_TABLES = (
    "in_product_attr", "in_location_attr", "in_customer_attr", "in_distr_channel_attr", "in_promo_attr",
    "in_customer_life", "in_location_life", "in_product_life", "in_sales", "in_stock", "in_sell_in",
    "in_sell_out", "in_product", "in_location", "in_customer", "in_distr_channel",
)

# The fixed 14-column issue table every suite writes.
ISSUE_DDL = (
    "PRODUCT_LVL_ID BIGINT, LOCATION_LVL_ID BIGINT, CUSTOMER_LVL_ID BIGINT, DISTR_CHANNEL_LVL_ID BIGINT, "
    "PRODUCT_LVL INT, LOCATION_LVL INT, CUSTOMER_LVL INT, DISTR_CHANNEL_LVL INT, PERIOD_DT DATE, "
    "INPUT_COLUMN STRING, INPUT_TABLE STRING, INPUT_VALUE DOUBLE, WARNING_TYPE STRING, WARNING STRING"
)

ISSUE_COLUMNS = tuple(part.strip().split(" ")[0] for part in ISSUE_DDL.split(","))


@lru_cache(maxsize=None)
def schema_of(name: str) -> StructType | None:
    """The declared schema of a known table, or None for an unknown one
    (parsed once per process; callers must not modify it)."""
    ddl = DDL.get(name)
    return StructType.fromDDL(ddl) if ddl else None


def issue_schema() -> StructType:
    return StructType.fromDDL(ISSUE_DDL)
