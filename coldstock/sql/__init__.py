"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file is a complete query over the input tables, used by
the tests to check the Spark jobs against an independent engine. Files whose
name starts with ``_`` are shared common table expressions, spliced in where a
query file says ``-- include: <name>``.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def render(name: str) -> str:
    """The SQL text of one query with its shared parts spliced in."""
    out = []
    for line in _text(f"{name}.sql").splitlines():
        if line.strip().startswith("-- include:"):
            out.append(render(line.split(":", 1)[1].strip()))
        else:
            out.append(line)
    return "\n".join(out)


def reference_sql() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    names = sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {n: render(n) for n in names}
