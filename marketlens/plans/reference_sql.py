"""Reference SQL for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file holds the final SELECT of one query; it runs
after ``sql/layers.sql``, the common table expressions that rebuild staging,
cleaning, the fact and the customer dimension from the three delivered tables.
The SQL is written for DuckDB and is used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def layers_sql() -> str:
    return (SQL_DIR / "layers.sql").read_text()


def reference_queries() -> dict[str, str]:
    if not SQL_DIR.exists():
        return {}
    prefix = layers_sql().rstrip().rstrip(",")
    out = {}
    for f in sorted(SQL_DIR.glob("*.sql")):
        if f.stem == "layers":
            continue
        out[f.stem] = prefix + "\n" + f.read_text()
    return out
