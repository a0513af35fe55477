"""Independent DuckDB SQL for the jobs whose result SQL can state.

Each ``<job>.sql`` file beside this module is one SELECT over the raw tables
(as views named after them) and, where convenient, over other jobs' results
referred to by their job names.  ``query(name)`` inlines those as common
table expressions, in dependency order, so each query stands alone.  Tests
run these in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent / "sql"


def _sources() -> dict[str, str]:
    return {p.stem: p.read_text().strip().rstrip(";") for p in sorted(HERE.glob("*.sql"))}


def query(name: str) -> str:
    """Stand-alone SQL of job ``name``."""
    src = _sources()
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        for dep in src:
            if dep != n and dep not in order and re.search(rf"\b{dep}\b", src[n]):
                if dep in stack:
                    raise ValueError(f"cycle through {dep}")
                visit(dep, stack + (dep,))
        if n not in order:
            order.append(n)

    visit(name, (name,))
    ctes = [f"{n} AS (\n{src[n]}\n)" for n in order if n != name]
    return ("WITH " + ",\n".join(ctes) + "\n" if ctes else "") + src[name]


def all_queries() -> dict[str, str]:
    """Stand-alone SQL of every job that has a SQL statement."""
    return {n: query(n) for n in _sources() if not n.startswith("_")}
