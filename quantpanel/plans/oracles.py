"""Check SQL (DuckDB dialect) for jobs whose result SQL can state.

Each ``sql/<name>.sql`` file computes what the job of the same name returns,
over the input tables registered as views under their names. Tests run both
and compare.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("quantpanel.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }


ORACLE_SQL = _load()
