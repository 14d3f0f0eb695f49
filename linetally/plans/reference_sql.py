"""Reference SQL for the reports, used to check them on a single machine.

Each ``sql/<name>.sql`` file states, in plain SQL over the landing tables
registered as views, what the function of the same name in ``plans``
returns.  ``{visible_corpus}``, ``{flowlog_parsed}`` and ``{counts_parsed}``
expand to the shared input steps in the ``sql/_*.sql`` files.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The SQL text for ``name``, with shared input steps expanded."""
    text = _read(name)
    if "{visible_corpus}" in text:
        text = text.replace("{visible_corpus}", _read("_visible_corpus"))
    if "{flowlog_parsed}" in text:
        text = text.replace("{flowlog_parsed}", _read("_flowlog_parsed"))
    if "{counts_parsed}" in text:
        text = text.replace("{counts_parsed}", _read("_counts_parsed"))
    return text


def available() -> list[str]:
    """Names of the reference SQL files, shared input steps left out."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
