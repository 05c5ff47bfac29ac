"""Independent DuckDB SQL reference implementations of the exact queries, used by the tests.

``sql/<query>.sql`` reads each table through a view of the same name. A ``$name`` placeholder
expands to the common table expressions in ``sql/shared/<name>.sql``.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def load_sql_statements() -> dict[str, str]:
    """Return the rendered SQL statements, keyed by query name."""
    filenames = sorted(
        path.name for path in _SQL_DIR.iterdir() if path.name.endswith(".sql")
    )
    return {name.removesuffix(".sql"): _render_sql_template(name) for name in filenames}


def _render_sql_template(relative_path: str) -> str:
    template = Template(
        _SQL_DIR.joinpath(relative_path).read_text(encoding="utf-8").strip()
    )
    ctes = {
        name: _render_sql_template(f"shared/{name}.sql")
        for name in template.get_identifiers()
    }
    return template.substitute(ctes)
