"""Reference SQL (DuckDB dialect) stating what each report returns.

Each report with a SQL statement of its result has ``sql/<report>.sql``; it
reads the raw source tables under their own names (``products``,
``inventory``, ``supplier_orders``, ``transportation``, ``hubs``) through the
typed tables and facts of ``sql/facts.sql`` and the shared intermediate
results of ``sql/shared.sql``.  The statements are independent of the Spark
code and serve as its test oracle.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(__file__), "sql")
_PARTS = ("facts", "shared")


def _read(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read().strip()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(
        f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql") and f[:-4] not in _PARTS
    )


def reference_sql(name: str) -> str:
    """The full statement for report ``name``, over the raw source tables."""
    body = _read(name)
    return f"WITH\n{_read('facts')},\n{_read('shared')}\nSELECT * FROM (\n{body}\n) AS result"
