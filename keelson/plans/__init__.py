"""The three workloads: marketplace reports, the geo experiment, and the outcome model.

Beside the code of each workload lie ``.sql`` files: DuckDB statements, over the raw input
tables registered as views under their names, of what a query returns. The tests compare each
Spark query with its statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def statement(workload: str, name: str) -> str:
    """Text of the DuckDB statement ``<workload>/<name>.sql``."""
    return (_HERE / workload / f"{name}.sql").read_text()
