"""Helpers for building small test tables and comparing results."""

import json
import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from venuelake.schemas import CATALOG_TABLES, SCHEMAS


def stored(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str, order: str = "id") -> list:
    return [row[name] for row in sorted(collect_rows(df), key=lambda row: row[order])]


def collect_tables(catalog, names=CATALOG_TABLES) -> dict[str, list[dict]]:
    """Collect the rows of the given catalog tables in a deterministic order."""
    return {
        name: sorted(
            collect_rows(catalog.read(name)), key=lambda row: (row.get("id"), repr(row))
        )
        for name in names
    }


def _to_arrow_table(name_or_ddl: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(name_or_ddl, name_or_ddl)))
    )


def table(spark, name_or_ddl: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame using a declared table's schema or a DDL string. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(name_or_ddl, rows), SCHEMAS.get(name_or_ddl, name_or_ddl)
    )


def write_tables(output_dir, **tables: list[dict]) -> str:
    """Write every declared table as Parquet and return the directory path. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def evaluate(spark, column_fn, texts: list) -> list:
    """Apply a column function to each input string and return the results in order."""
    df = table(
        spark,
        "id int, text string",
        [{"id": n, "text": text} for n, text in enumerate(texts)],
    )
    # Without the shuffle, Spark would evaluate the function directly, skipping the optimizer and code generation.
    return column(df.repartition(1).withColumn("result", column_fn(df.text)), "result")


def capture(
    capture_id: int, provider: str, kind: str, entity_key: str, body, **overrides
) -> dict:
    return {
        "capture_id": capture_id,
        "run_id": 1,
        "provider": provider,
        "kind": kind,
        "entity_key": entity_key,
        "page_no": 1,
        "url": entity_key,
        "final_url": entity_key,
        "status": 200,
        "fetched_at": datetime(2024, 8, 1, 12),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def record(record_id: int, payload, spider: str = "grubhub", run_id: int = 1) -> dict:
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return {"record_id": record_id, "run_id": run_id, "spider": spider, "payload": text}


def restaurant(uuid, **fields) -> dict:
    return {"SHEET": "restaurants", "uuid": uuid, **fields}


def dish(uuid, parent, **fields) -> dict:
    return {"SHEET": "menu_items", "uuid": uuid, "restaurant_id": parent, **fields}


def create_records_df(spark, *payloads, first_id: int = 1) -> DataFrame:
    return table(
        spark,
        "spider_records",
        [record(n, payload) for n, payload in enumerate(payloads, first_id)],
    )


def parquet_files(*locations: str) -> set[Path]:
    paths = [Path(location.removeprefix("file:")) for location in locations]
    return {
        file
        for path in paths
        for file in ([path] if path.is_file() else path.rglob("*.parquet"))
    }


def count_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point rounding."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if actual_row.keys() != expected_row.keys() or not all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ):
            raise AssertionError(f"found    {actual_row}\nexpected {expected_row}")
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: dict) -> tuple[str, list[float]]:
    values = [row[name] for name in sorted(row)]
    return repr([v for v in values if not isinstance(v, float)]), [
        v for v in values if isinstance(v, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
