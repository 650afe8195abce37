"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each ``.sql`` file beside this module is named for the query it states and reads
the input tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

STATED = ["claim_status_counts", "one_policy_per_key", "register_conflicts", "latest_decisions",
          "routed_name", "validate_policies", "intake_by_day", "duplicate_groups", "claim_status",
          "surrogate_key", "flag_duplicates", "extract_reason"]


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {name: (HERE / f"{name}.sql").read_text() for name in STATED}
