"""Jobs over a folder of tables: one function per query, ``(spark, root, **params)``.

``root`` holds the tables as ``<name>.parquet``. Each job reads only the tables
it needs, with declared schemas, and returns a lazy DataFrame; nothing is
collected. DuckDB SQL stating the same results lives in ``plans/sql`` and is
used by the test suite as an independent check.
"""

import os


def sql_text(name: str) -> str:
    """The reference SQL (DuckDB dialect) stating the result of query ``name``."""
    with open(os.path.join(os.path.dirname(__file__), "sql", f"{name}.sql")) as fh:
        return fh.read()


def sql_names() -> list[str]:
    """Queries that have reference SQL."""
    folder = os.path.join(os.path.dirname(__file__), "sql")
    return sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql"))
