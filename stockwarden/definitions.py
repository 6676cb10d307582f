"""Reference SQL definitions of the queries, used to validate the Spark results against DuckDB.

Each definition lives in the `sql` folder of the package that implements the query, and is written for
clarity rather than scale. Within a definition, `$name` expands to the named definition as a subquery.
"""

from importlib.resources import files
from string import Template

_PACKAGES = ("stockwarden.plans", "stockwarden.streaming")


def _find_sql_files() -> dict[str, object]:
    paths = (
        path for package in _PACKAGES for path in (files(package) / "sql").iterdir()
    )
    return {
        path.name.removesuffix(".sql"): path
        for path in paths
        if path.name.endswith(".sql")
    }


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files())


def load_sql_definition(name: str) -> str:
    """Load a definition as a self-contained DuckDB query over the input tables, inlining its dependencies."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {dep: f"(\n{load_sql_definition(dep)})" for dep in template.get_identifiers()}
    )
