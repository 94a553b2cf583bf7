"""DuckDB statements that restate what the queries return, for testing them.

Each ``.sql`` file beside an operator module holds one ``SELECT`` named for
what it computes, and lists on a ``-- needs:`` line the landing tables or
other statements it reads.  ``statement(name)`` inlines every needed
statement as a common table expression, so the text runs in DuckDB over
views of the landing tables alone.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

LANDING_TABLES = frozenset({"route_records", "route_archives", "archive_releases"})
_FOLDERS = ("operators", "sources", "streaming")
_ROOT = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    found: dict[str, Path] = {}
    for folder in _FOLDERS:
        for path in sorted((_ROOT / folder).glob("*.sql")):
            found[path.stem] = path
    return found


def _parse(name: str) -> tuple[list[str], str]:
    path = _files().get(name)
    if path is None:
        raise KeyError(f"no SQL statement named {name!r}")
    needs: list[str] = []
    body: list[str] = []
    for line in path.read_text(encoding="utf-8").splitlines():
        stripped = line.strip()
        if stripped.startswith("-- needs:"):
            needs = [n.strip() for n in stripped[len("-- needs:"):].split(",") if n.strip()]
        elif not stripped.startswith("--"):
            body.append(line)
    return needs, "\n".join(body).strip().rstrip(";")


def available() -> list[str]:
    """Names of all statements."""
    return sorted(_files())


def statement(name: str) -> str:
    """A self-contained DuckDB ``SELECT`` for ``name`` over the landing tables."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in LANDING_TABLES or n in order:
            return
        if n in stack:
            raise ValueError(f"cyclic SQL dependencies: {' -> '.join(stack + (n,))}")
        for dep in _parse(n)[0]:
            visit(dep, stack + (n,))
        order.append(n)

    visit(name, ())
    *deps, last = order
    body = _parse(last)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_parse(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"
