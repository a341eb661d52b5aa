"""SQL statements of what several queries return, kept as ``.sql`` files beside
the operators they describe.  Each is written for DuckDB over views named after
the landed tables and serves as an independent statement of the result."""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def statement_names() -> list[str]:
    return list(_files())


def statement(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")
