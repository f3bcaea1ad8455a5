"""Column roles read from names.

The checks decide which columns are keys and dates from the column names the
two tables share, so the same check works on any pair of planning tables.
Every operator also accepts explicit columns.
"""

from __future__ import annotations

from collections.abc import Sequence


def shared_id_columns(a: Sequence[str], b: Sequence[str]) -> list[str]:
    """Columns in both tables whose upper-cased name contains ``ID``, in the
    first table's column order (``PROMO_ID`` counts too)."""
    other = set(b)
    return [c for c in a if c in other and "ID" in c.upper()]


def shared_time_ids(a: Sequence[str], b: Sequence[str]) -> list[str]:
    """Shared id columns that name a product or a location."""
    return [c for c in shared_id_columns(a, b) if "PRODUCT" in c.upper() or "LOCATION" in c.upper()]


def shared_date_columns(a: Sequence[str], b: Sequence[str]) -> list[str]:
    """Columns in both tables whose name ends with ``_DT`` (exact case)."""
    other = set(b)
    return [c for c in a if c in other and c.endswith("_DT")]


def find_column(columns: Sequence[str], name: str) -> str | None:
    """The column called ``name`` ignoring case, or None."""
    if name in columns:
        return name
    wanted = name.strip().upper()
    return next((c for c in columns if c.upper() == wanted), None)
