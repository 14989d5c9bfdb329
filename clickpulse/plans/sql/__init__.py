"""DuckDB statements stating what the named analytics return, as cross-checks.

Each ``<name>.sql`` reads ``events`` (accepted topic events) and
``upload_events`` (accepted uploaded lines), both defined here from the raw
``activity_records`` and ``upload_lines`` tables by ``payload_rules.sql``.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    """Names of the analytics with a statement."""
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql") and f != "payload_rules.sql")


def statement(name: str) -> str:
    """The full DuckDB statement for analytic ``name`` over the raw tables."""
    rules = _read("payload_rules")
    topic = rules.replace("payloads", "(SELECT \"partition\" AS k1, \"offset\" AS k2, decode(value) AS text "
                                      "FROM activity_records)")
    uploads = rules.replace("payloads", "(SELECT file_name AS k1, line_no AS k2, value AS text FROM upload_lines)")
    head = (f"WITH events AS (SELECT k1 AS \"partition\", k2 AS \"offset\", * EXCLUDE (k1, k2) FROM ({topic})),\n"
            f"upload_events AS (SELECT k1 AS file_name, k2 AS line_no, * EXCLUDE (k1, k2) FROM ({uploads}))")
    body = "\n".join(line for line in _read(name).splitlines() if not line.startswith("--")).strip()
    if body.upper().startswith("WITH "):
        return f"{head},\n{body[5:]}"
    return f"{head}\n{body}"
