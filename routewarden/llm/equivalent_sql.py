"""Independent DuckDB SQL reference implementations of selected queries, used by the tests."""

from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Return SQL text keyed by query name. Each input table is read as a view of the same name."""
    scripts = (files(__package__) / "sql").iterdir()
    return {
        script.name.removesuffix(".sql"): script.read_text("utf-8")
        for script in scripts
    }
