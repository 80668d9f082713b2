"""DuckDB SQL equivalents of the queries, written against views named after the tables."""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Read ``<name>.sql``, recursively expanding each ``{{other}}`` include with the contents of ``other.sql``."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{([\w/]+)\}\}", lambda include: load_statement(include[1]), sql)
