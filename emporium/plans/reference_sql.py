"""Independent SQL statements of what the jobs return, for testing.

Each ``<name>.sql`` beside this module states one job's result in plain SQL
over the source extracts (registered as views under their table names). The
statements share the relation definitions in ``warehouse_relations.sql``,
which are prepended as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = "warehouse_relations"


def available() -> list[str]:
    """Names of all jobs that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _SHARED)


def reference_sql(name: str) -> str:
    """Complete SQL text for job ``name``, shared definitions included."""
    shared = (_HERE / f"{_SHARED}.sql").read_text()
    shared = "\n".join(line for line in shared.splitlines() if not line.lstrip().startswith("--"))
    body = (_HERE / f"{name}.sql").read_text().strip()
    if body[:4].upper() == "WITH":
        return f"WITH {shared},\n{body[4:]}"
    return f"WITH {shared}\n{body}"
