"""Reference SQL (DuckDB dialect) for results that plain SQL can state, keyed by result name.

Each statement reads the landed tables registered as views under their names
and is kept beside the operator it checks; this module only gathers them.
"""

from __future__ import annotations

from tributary.operators.monitoring import HOT_KEYS_TOP_K_SQL, OFFSET_GAP_REPORT_SQL

ORACLE_SQL: dict[str, str] = {
    "offset_gap_report": OFFSET_GAP_REPORT_SQL,
    "hot_keys_top_k": HOT_KEYS_TOP_K_SQL,
}
