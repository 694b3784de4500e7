"""Reference DuckDB SQL for validating query results on small datasets.

``sql/NAME.sql`` corresponds to the query ``NAME``. The statements are written to be easy to verify, not to
scale. They read the input tables as views, and may use the shared definitions in ``sql/_terms.sql``.
"""

import re
from importlib.resources import files

# The NUMBER(cell) macro parses a cell as a finite decimal number, or returns null.
_NUMBER_SQL_TEMPLATE = r"""(CASE WHEN regexp_full_match({0}, '[ \t-\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t-\r]*')
    AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END)"""


def sql_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each query, keyed by query name."""
    sources = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in (files(__package__) / "sql").iterdir()
    }
    shared_sql = sources.pop("_terms")
    return {
        name: _expand_macros(f"{shared_sql}\nSELECT * FROM (\n{sql})")
        for name, sql in sorted(sources.items())
    }


def _expand_macros(statement: str) -> str:
    return re.sub(
        r"\bNUMBER\(([\w.]+)\)",
        lambda match: _NUMBER_SQL_TEMPLATE.format(match[1]),
        statement,
    )
