"""DuckDB statements stating what several jobs return, used to test them.

Each ``sql/<name>.sql`` file holds one query over the typed views of
``sql/typed_views.sql``, which re-state the loading rules (date, time,
integer and missing-token parsing) in DuckDB SQL over the raw tables.
:func:`statement` joins the two into one runnable statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "typed_views")


def compose(body: str) -> str:
    """One runnable statement: the typed views followed by a query over them."""
    views = (SQL_DIR / "typed_views.sql").read_text()
    return f"WITH\n{views}\n{body}"


def statement(name: str) -> str:
    return compose((SQL_DIR / f"{name}.sql").read_text())
