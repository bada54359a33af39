"""Independent reference implementations of the queries in DuckDB SQL, over the same input tables.

Each file contains one SELECT. A `-- uses: a, b` directive on the first line declares the other files it reads
as tables, and a `$name` placeholder expands to the contents of a file of shared expressions.
"""

from importlib.resources import files
from string import Template

USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )


def _render_template(name: str) -> str:
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.safe_substitute(
        {
            placeholder: _render_template(placeholder)
            for placeholder in template.get_identifiers()
        }
    )


def resolve_steps(name: str) -> dict[str, str]:
    """Return the SQL for a query and its transitive dependencies, keyed by name in dependency order."""
    query = _render_template(name)
    dependencies = (
        query.partition("\n")[0].removeprefix(USES_DIRECTIVE).split(",")
        if query.startswith(USES_DIRECTIVE)
        else []
    )
    return {
        step: sql
        for dependency in dependencies
        for step, sql in resolve_steps(dependency.strip()).items()
    } | {name: query}


def build_statement(name: str) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})" for step, sql in resolve_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
