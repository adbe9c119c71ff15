"""Reference SQL of the datasets, for checking the Spark plans against an independent engine.

Each dataset with a SQL statement of what it returns has a file ``sql/<dataset>.sql`` over the
source tables (as views named like the tables) for the default reporting date.  A file may
start with ``-- uses: a b`` to read other datasets; ``reference_sql`` inlines those as common
table expressions, dependencies first.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _body(name: str) -> tuple[str, list[str]]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    lines = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = line.split(":", 1)[1].split()
        elif not line.startswith("--"):
            lines.append(line)
    return "\n".join(lines).strip().rstrip(";"), uses


def available() -> list[str]:
    """Datasets that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """One self-contained statement computing dataset ``name`` from the source tables."""
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for dep in _body(n)[1]:
            visit(dep)
        order.append(n)

    visit(name)
    body = _body(name)[0]
    deps = [n for n in order if n != name]
    if not deps:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_body(n)[0]}\n)" for n in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
