"""Reference SQL, in DuckDB's dialect, that defines the expected result of each exact job.

The statements are written for readability and result validation, not for scale. They query the
input tables by name and assume the jobs' default dates. Each is stored in the ``sql``
directory of its job's package and builds on the CTEs in ``plans/sql/shared_steps.sql``.
A ``{name}`` placeholder expands to the named job's query as a subquery.
"""

import re
from importlib.resources import files

_SQL_DIRS = [files("seasongap") / package / "sql" for package in ("plans", "streaming")]


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query`` to build a complete statement."""
    return f"{_read_query('shared_steps')}SELECT * FROM (\n{query})"


def load_statement(name: str) -> str:
    """Load the complete SQL statement for the named job."""
    return with_shared_ctes(_read_query(name))


def list_jobs_with_sql() -> list[str]:
    """Return the sorted names of all jobs that have reference SQL."""
    names = {
        file.name.removesuffix(".sql")
        for folder in _SQL_DIRS
        for file in folder.iterdir()
    }
    return sorted(names - {"shared_steps"})


def _read_query(name: str) -> str:
    for folder in _SQL_DIRS:
        if (file := folder / f"{name}.sql").is_file():
            template = file.read_text(encoding="utf-8")
            return re.sub(
                r"\{([a-z_]+)\}", lambda match: f"(\n{_read_query(match[1])})", template
            )
    raise KeyError(f"no SQL states the result of {name}")
