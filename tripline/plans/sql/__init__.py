"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is an independent statement of one query's
result over the landing tables registered as views under their own names
(``taxi_trips``, ``taxi_zones``, ``file_columns``, ...). The definitions of
raw rows, clean trips and typed zones they share live in ``_base.sql`` and
are put in front as common table expressions. Tests compare the Spark jobs
with these statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_USES_BASE = ("raw_trips", "gated", "clean_trips", "zones", "footer_errors", "delivery_counts", "backfill_state", "first_files")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The complete statement for query ``name``."""
    body = (_HERE / f"{name}.sql").read_text().strip()
    if not any(t in body for t in _USES_BASE):
        return body
    base = (_HERE / "_base.sql").read_text().strip()
    if body[:4].upper() == "WITH":
        return f"WITH {base},\n{body[4:].lstrip()}"
    return f"WITH {base}\n{body}"
