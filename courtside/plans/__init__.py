"""Batch jobs composed from the library's operators.

Each ``run_<name>(spark, data_dir)`` reads the input tables under ``data_dir`` and
returns the job's result; the functions it calls take DataFrames and can be
composed freely.  Some jobs have a DuckDB SQL statement beside them,
``<name>.sql``, that states the same result over the raw tables; the tests
compare the two.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str, package: str = __package__) -> str:
    """The SQL statement ``<name>.sql`` kept beside the jobs of ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names(package: str = __package__) -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(package).iterdir()
                  if p.name.endswith(".sql"))
