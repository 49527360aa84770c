"""End-to-end jobs, one module per workload.

``sql/`` holds, for reports whose result can be stated as one query, that
query in DuckDB's dialect over the raw extracts. They document what each
job returns and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def report_sql(name: str) -> str:
    """The DuckDB statement of what report ``name`` returns (``sql/<name>.sql``)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
