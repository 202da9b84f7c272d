"""Ready-made jobs of ``(spark, data_dir)`` over a folder of monitoring tables.

Some jobs come with a DuckDB statement (``<job>.sql`` beside the modules) that
states the same result over the same tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def job_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
