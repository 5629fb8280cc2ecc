"""What the exact queries return, stated plainly in DuckDB's SQL. The tests compare the two.

``sql/<query>.sql`` reads the datasets as views of their names. It can include another file as
``{name}``, or as ``{name(argument)}`` if that file has a place for an argument, written ``$1``.
Files that are only ever included lie in ``sql/parts``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE_PATTERN = re.compile(r"\{([a-z]\w*)(?:\((.*?)\))?\}")


def names() -> list[str]:
    """The queries that have a definition."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def render_sql(name: str, argument: str | None = None) -> str:
    """The definition of a query as one statement."""
    [path] = _SQL_DIR.rglob(f"{name}.sql")
    text = path.read_text(encoding="utf-8").replace("$1", argument or "")
    return _INCLUDE_PATTERN.sub(
        lambda include: f"({render_sql(*include.groups())})", text
    )
