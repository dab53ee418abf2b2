"""Audits and reports, each a function ``(spark, tables_dir) -> DataFrame``.

Where a query's result can be stated in plain SQL, the statement sits beside
the module as ``<query>.sql``; the test suite runs it with DuckDB over the same
tables and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The plain-SQL statement of query ``name``.

    A statement may start with ``-- uses: other`` to read another query's
    result under that name; the other statement is then supplied as a
    common table expression.
    """
    text = (_HERE / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        used = [u.strip() for u in first.split(":", 1)[1].split(",") if u.strip()]
        ctes = ",\n".join(f"{u} AS (\n{reference_sql(u)}\n)" for u in used)
        body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
        if body.lstrip().upper().startswith("WITH "):
            body = body.lstrip()[len("WITH "):]
            return f"WITH {ctes},\n{body}"
        return f"WITH {ctes}\n{text}"
    return text


def reference_sql_names() -> list[str]:
    """Names of all queries that have a plain-SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
