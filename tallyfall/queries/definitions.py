"""Unoptimized DuckDB SQL reference implementations of the queries.

The statements in ``sql/`` read the raw tables by name and use different methods from the Spark code, so
comparing their results tests both. A ``-- uses:`` line declares a statement's dependencies.
"""

import re
from importlib.resources import files

from tallyfall.queries.defaults import AS_OF, FEED_END

_SQL_DIR = files("tallyfall.queries") / "sql"


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Return the named SQL statement with its dependencies as CTEs and the default dates substituted."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_text(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    statement = f"WITH {ctes}\nSELECT * FROM {name}"
    return statement.replace("$as_of", f"DATE '{AS_OF}'").replace(
        "$feed_end", f"DATE '{FEED_END}'"
    )


def _text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in re.findall(r"^-- uses: (.*)", _text(name), re.M)
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
