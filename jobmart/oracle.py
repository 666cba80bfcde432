"""Reference SQL of the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside the operator code holds DuckDB SQL over the
input tables registered as views under their names.  Tests run both and
compare results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def load_oracle_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
