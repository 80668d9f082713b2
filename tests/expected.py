"""Registry of built-in queries, and expected results for the exact ones."""

from functools import cache
from importlib.resources import files

import duckdb

from tests.brute_force import tables
from tests.brute_force.crawl import Crawl
from venuelake.jobs import all_queries, sql
from venuelake.schemas import SCHEMAS

QUERIES = all_queries()
SQL_QUERY_NAMES = {
    path.name.removesuffix(".sql")
    for path in files(sql).iterdir()
    if path.name.endswith(".sql")
}
EXACT_QUERY_NAMES = sorted(
    SQL_QUERY_NAMES | (QUERIES.keys() & {*dir(Crawl), *dir(tables)})
)

get_crawl = cache(Crawl)


def expected_rows(name: str, data_dir: str) -> list[dict]:
    """Compute a query's expected rows from its SQL in DuckDB, or from its Python reference if it has no SQL."""
    if name not in SQL_QUERY_NAMES:
        return list(
            getattr(get_crawl(data_dir), name)()
            if hasattr(Crawl, name)
            else getattr(tables, name)(data_dir)
        )
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql.load_statement(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
