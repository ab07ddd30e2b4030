"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``*.sql`` file in the ``sql`` folder beside this module is named after
the job it describes and reads the stored tables as views of the same names.
The tests run them with DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every job that has one."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
