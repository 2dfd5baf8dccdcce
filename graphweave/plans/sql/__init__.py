"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each `<name>.sql` file computes the result of the job of the same name with
its default parameters, over views named after the data folder's tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """{job name: SQL text} for every reference query in this folder."""
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
