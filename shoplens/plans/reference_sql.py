"""Independent SQL statements of what some jobs compute, for DuckDB.

Each ``sql/<query>.sql`` file restates one job over the raw tables, written
separately from the DataFrame code; the tests run both and compare results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("shoplens.plans").joinpath("sql")
    if not folder.is_dir():
        return {}
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in sorted(folder.iterdir(), key=lambda p: p.name)
        if f.name.endswith(".sql")
    }
