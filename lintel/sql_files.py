"""Load the reference SQL that independently defines each query's expected result.

Each package stores its statements in its ``sql`` folder. They use the DuckDB dialect and read views
named after the input tables. Only the tests use them, to compare each query with its reference.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)/(\w+)\}")


def load_sql(package: str, name: str) -> str:
    """Load ``lintel/<package>/sql/<name>.sql`` and expand its includes."""
    return expand_sql(
        files("lintel").joinpath(package, "sql", f"{name}.sql").read_text("utf-8")
    )


def expand_sql(statement: str) -> str:
    """Inline each ``${package/name}`` include as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql(*match.groups())})", statement
    )
