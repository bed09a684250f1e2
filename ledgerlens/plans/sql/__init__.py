"""DuckDB reference queries for the job outputs, over views named after the input tables.

The queries use naive approaches, such as enumerating every pair, and share no logic with the
Spark code. They serve as both a readable specification and an independent correctness check.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__)

# CTEs in ``shared``, in dependency order: each may reference earlier ones.
_SHARED_CTES = (
    "flat_events",
    "flat_intraday",
    "addressed_events",
    "purchases",
    "reconciled",
    "clock_offsets",
    "checked_updates",
    "latest_updates",
    "current_ledger",
    "identified_hits",
    "forwarded_hits",
    "cleaned_export",
    "matched_orders",
    "planted_orders",
    "channel_totals",
)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in _SQL_DIR.iterdir()
        if f.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a job's full SQL statement, including the shared CTEs it depends on."""
    ctes = [f"result AS (\n{_read(f'{name}.sql')})"]
    for cte_name in reversed(_SHARED_CTES):
        if re.search(rf"\b(FROM|JOIN) {cte_name}\b", "\n".join(ctes)):
            ctes.insert(0, f"{cte_name} AS (\n{_read(f'shared/{cte_name}.sql')})")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"


def _read(path: str) -> str:
    return _SQL_DIR.joinpath(path).read_text(encoding="utf-8")
