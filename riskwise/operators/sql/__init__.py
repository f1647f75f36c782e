"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file reads the raw tables by name.  A file may start
with ``-- uses: a, b`` to build on other files' results, which are then
inlined as common table expressions.  Tests run these statements in DuckDB
over the same Parquet files and compare the results with the Spark queries.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_DIR = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def _raw(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def _body(name: str) -> str:
    lines = _raw(name).strip().splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


@lru_cache(maxsize=None)
def statement(name: str) -> str:
    """Standalone SQL for ``name`` with its dependencies inlined as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_raw(n)):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
