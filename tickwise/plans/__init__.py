"""End-to-end jobs over a folder of tables.

Every job here is a function ``(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` (``<folder>/<table>.parquet``) and returns a
lazy DataFrame. Several jobs have an equivalent SQL statement beside them
(``<job>.sql``), written for DuckDB over the same tables; the test suite
runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """The SQL statement stored beside the job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
