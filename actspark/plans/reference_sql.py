"""Reference SQL statements that state what several jobs return.

Each file in ``sql/`` is a standalone DuckDB query over the delivered tables
registered as views under their own names. They serve as independent checks of
the Spark jobs on small data; the jobs never run them.
"""

from __future__ import annotations

from importlib.resources import files


def load(name: str) -> str:
    return (files("actspark.plans") / "sql" / f"{name}.sql").read_text()
