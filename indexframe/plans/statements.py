"""DuckDB SQL equivalents of the queries, used to verify their results independently."""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent / "sql"


def load_statement(name: str) -> str:
    """Return the SQL for the named query. It expects views named after the input tables."""
    return _expand_subqueries(_SQL_DIR / f"{name}.sql")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL equivalent."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _expand_subqueries(path: Path) -> str:
    """Read a SQL file, recursively replacing each ``$name`` with ``name.sql`` as a subquery."""
    template = Template(path.read_text(encoding="utf-8"))
    sql_files = {
        name: next(_SQL_DIR.rglob(f"{name}.sql")) for name in template.get_identifiers()
    }
    return template.safe_substitute(
        {
            name: f"(\n{_expand_subqueries(sql_file)})"
            for name, sql_file in sql_files.items()
        }
    )
