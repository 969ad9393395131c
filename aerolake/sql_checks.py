"""DuckDB SQL statements of what queries return, used as independent checks.

A ``<query>.sql`` file beside a query's code states its result over the same
tables, registered in DuckDB as views under their table names.  The tests run
the Spark job and the SQL and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ["operators", "plans", "sources", "streaming"]


def load_sql_checks() -> dict[str, str]:
    """Map of query name to its DuckDB SQL."""
    out = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            out[path.stem] = path.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
