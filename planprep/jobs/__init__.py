"""Runnable jobs: each takes a Spark session and the folder holding the input
tables, and returns the job's result as a DataFrame.

Jobs that persist output write it below a fresh run folder inside the
cluster's checkpoint folder and return the written table, so that a caller
reading the result does not recompute the plan.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The DuckDB statement, shipped beside the jobs, that states what the job
    of the same name returns; the test suite compares the two."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
