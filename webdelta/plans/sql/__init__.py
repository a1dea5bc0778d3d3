"""Reference SQL (DuckDB dialect) stating what each deterministic query returns.

Each ``<query>.sql`` file in this folder computes the same result as the job
of that name, over the raw tables registered as views named ``visit_log``,
``hit_log``, ``page_stats``, ``report_log``, ``goal_catalog`` and
``metric_units``, or over the stored table ``metric_store``.  The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, for every ``.sql`` file shipped here."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
