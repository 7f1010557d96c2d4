"""Reference SQL queries that define the expected output of the jobs.

A job with an exact result has a ``<job name>.sql`` file next to its module, in DuckDB's dialect.
The queries favour obvious correctness over performance; the tests compare each job's output with
its reference query.
"""

import inspect
from pathlib import Path

from answerpace.registry import Job

_COMMON_RELATIONS = Path(__file__).with_name("common_relations.sql")


def _sql_file(job: Job) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def has_plain_sql(job: Job) -> bool:
    """Return whether ``job`` has a reference SQL query."""
    return _sql_file(job).exists()


def with_common_relations(query: str) -> str:
    """Prepend the CTEs in ``common_relations.sql`` to make ``query`` self-contained."""
    return f"{_COMMON_RELATIONS.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def plain_sql(job: Job) -> str:
    """Return a single SQL query over the site's tables that is equivalent to ``job``."""
    return with_common_relations(_sql_file(job).read_text(encoding="utf-8"))
