"""Reference SQL kept beside the operators, for checking results with DuckDB.

Each ``<query>.sql`` file states, over views named after the input tables, what
the query of the same name returns with the default parameters of
:mod:`wattline.entrypoints`.  Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("wattline.operators", "wattline.sources", "wattline.plans", "wattline.streaming")


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
