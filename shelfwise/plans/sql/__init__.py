"""Reference SQL (DuckDB dialect) stating what a query returns, used to test the Spark jobs.

Each ``<query>.sql`` file holds the body of one query over the raw tables registered as
views under their own names. ``common.sql`` defines shared building blocks (clean sales,
signed ledger, current model batches, store attributes) as CTEs that every body may use;
a body is either a plain ``SELECT`` or further CTEs starting with a comma.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Query name → complete DuckDB SQL."""
    common = _read("common.sql").strip()
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name == "common.sql":
            continue
        body = entry.read_text(encoding="utf-8").strip()
        out[name[:-4]] = f"{common}\n{body}\n"
    return out
