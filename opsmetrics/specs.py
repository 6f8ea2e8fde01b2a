"""Reference SQL that specifies the expected query results.

Each query with an exact expected result has a DuckDB query in the ``sql`` folder next to its code.
It reads the source tables by name and favours readability over performance; the tests compare the
Spark job against it. The other files there are shared subqueries, or compute the exact baselines used
to evaluate sketches and models.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

SPEC_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def load_spec_sql(name: str) -> str:
    """Load ``<name>.sql`` and expand its references."""
    return expand_sql_references(SPEC_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    """Replace each ``$name`` in ``sql`` with the contents of ``<name>.sql`` as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_spec_sql(name)})" for name in template.get_identifiers()}
    )
