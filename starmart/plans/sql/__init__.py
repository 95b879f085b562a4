"""DuckDB statements of what selected jobs return, used to test them.

Each ``<job>.sql`` file is one query over the raw tables registered as views
under their own names (``raw_customers``, ..., ``fx_payloads``).  Shared
staging steps live in ``_staging.sql`` as a ``WITH`` list that each file
starts from.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL stating its expected result."""
    prelude = (_HERE / "_staging.sql").read_text() if (_HERE / "_staging.sql").exists() else ""
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        out[path.stem] = prelude + path.read_text()
    return out
