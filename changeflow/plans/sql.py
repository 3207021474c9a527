"""Reference SQL for validating job results with DuckDB.

Each ``<job>.sql`` is stored next to its job and references the input tables by name. CTEs used by
multiple queries are defined once in ``shared_sql``.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PLANS_DIR / "shared_sql"


def _collect_shared_ctes(sql: str, ctes: dict[str, str]) -> dict[str, str]:
    """Recursively add the shared CTEs referenced by ``sql`` to ``ctes`` in dependency order."""
    for file in sorted(_SHARED_SQL_DIR.glob("*.sql")):
        if file.stem not in ctes and re.search(rf"\b(FROM|JOIN)\s+{file.stem}\b", sql):
            cte_sql = file.read_text(encoding="utf-8")
            _collect_shared_ctes(cte_sql, ctes)[file.stem] = cte_sql
    return ctes


def with_shared_ctes(sql: str) -> str:
    """Make a query self-contained by prepending the shared CTEs it references."""
    cte_sql = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _collect_shared_ctes(sql, {}).items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if cte_sql else sql


def load_equivalent_sql(job_name: str) -> str | None:
    """Return a job's self-contained reference query, or ``None`` if it has no SQL equivalent."""
    files = [
        file
        for file in _PLANS_DIR.glob(f"*/{job_name}.sql")
        if file.parent != _SHARED_SQL_DIR
    ]
    return with_shared_ctes(files[0].read_text(encoding="utf-8")) if files else None
