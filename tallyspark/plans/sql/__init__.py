"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is an independent statement of a query's result,
used by the tests to check the Spark plans.  Files that read the prepared
sales lines refer to a relation named ``prepared``, defined once in
``prepared_sales.sql`` and supplied as a common table expression.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PREPARED_MARK = "-- reads: prepared"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The full DuckDB statement for ``name`` over the raw input tables."""
    body = (_HERE / f"{name}.sql").read_text()
    if _PREPARED_MARK in body and name != "prepared_sales":
        prepared = (_HERE / "prepared_sales.sql").read_text()
        lines = body.splitlines()
        first = next(i for i, line in enumerate(lines) if line.strip() and not line.lstrip().startswith("--"))
        if lines[first].startswith("WITH "):
            lines[first] = "," + lines[first][len("WITH"):]
        return f"WITH prepared AS (\n{prepared}\n)\n" + "\n".join(lines) + "\n"
    return body
