"""DuckDB reference SQL for the reports whose result SQL can state exactly.

Each ``<report>.sql`` file computes the same rows as the Spark job of that
name, over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of report name to its DuckDB SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
