"""DataFrame operators: profiling, transforms, rules, detectors, health,
lineage, incidents, runs and reports.  Every operator takes and returns
DataFrames and works on all batches at once: the batch is a column, not a loop."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what the query ``name`` returns, over views named like
    the tables.  Used by the tests to check the Spark plans."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def has_expected_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
