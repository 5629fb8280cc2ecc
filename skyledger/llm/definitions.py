"""Reference DuckDB SQL for selected corpus queries, written against views named after their input tables."""

from importlib import resources


def load_sql(name: str) -> str:
    """Read the SQL statement from ``sql/<name>.sql``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
