"""Tests that small updates need little I/O regardless of table size."""

import pytest
from pyspark.sql.functions import lit, nullif

from tests.helpers import column, count_rows, dish, parquet_files, write_tables
from venuelake.operators import id_ranges
from venuelake.operators.buckets import BucketedTable
from venuelake.operators.table_keys import KEY_INDEXES, TableKeyIndex
from venuelake.schemas import CATALOG_TABLES

PARTITION_ROWS = 500


def test_bucketed_table_keeps_latest_row_per_key_and_splits_full_buckets(
    spark, catalog, traffic
):
    totals = BucketedTable("totals", ["key"])
    catalog.adopt("nowhere", [], partition_rows=50)
    for total, keys in enumerate([range(30), range(20, 1000), range(7, 8)]):
        df = (
            spark.range(keys.start, keys.stop)
            .select(nullif("id", lit(25)), lit(total))
            .toDF("key", "total")
        )
        with traffic(catalog) as io_stats, catalog.transaction() as txn:
            totals.upsert(txn, df)
    snapshot = catalog.snapshot()
    expected = {
        None if key == 25 else key: 2 if key == 7 else int(key >= 20)
        for key in range(1000)
    }
    assert dict(totals.read(snapshot).collect()) == expected and totals.read(
        snapshot, df
    ).collect() == [(7, 2)]
    assert (
        io_stats.written
        <= max(
            count_rows(parquet_files(folder.path))
            for folder in snapshot.folders("totals")
        )
        <= 50
    )


def test_lookup_on_unindexed_table_scans_keys_once(
    spark, catalog, tmp_path, monkeypatch
):
    menu = [{"id": n, "uuid": f"u{n % 50}"} for n in range(100)]
    catalog.adopt(
        write_tables(tmp_path / "data", menu_items=menu),
        CATALOG_TABLES,
        partition_rows=20,
    )
    with catalog.transaction() as txn:
        id_ranges.lay_out(txn, "menu_items")
    key_index = KEY_INDEXES["menu_items"]
    scanned_row_counts = []
    lookup_keys = key_index.keys_of(
        spark.range(1).select(lit("u7").alias("uuid")), "uuid"
    )

    def spy_keys_of(self, rows, *kinds, original=TableKeyIndex.keys_of, **kwargs):
        scanned_row_counts.append(rows.count())
        return original(self, rows, *kinds, **kwargs)

    monkeypatch.setattr(TableKeyIndex, "keys_of", spy_keys_of)
    assert column(
        key_index.rows_with(catalog.snapshot(), lookup_keys, "uuid"), "id"
    ) == [7, 57]
    assert scanned_row_counts == [100]
