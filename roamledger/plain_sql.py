"""Reference DuckDB SQL for each query, used to cross-check the Spark jobs.

The statements are in each package's ``sql`` directory. They favor obvious correctness over
scalability. Within a statement, ``$name`` expands to the statement of that name as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether reference SQL exists for ``name``. Approximate and ML results have none."""
    return name in _SQL_FILES


@cache
def statement(name: str) -> str:
    """Return the named statement, expanded into a self-contained query over the raw tables."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {
        identifier: f"({statement(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.substitute(subqueries)
