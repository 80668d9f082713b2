import pytest
from pyspark.sql.types import StructType

from tests.helpers import column, collect_rows, table, write_tables
from venuelake.session import run_concurrently
from venuelake.sources import workspace
from venuelake.sources.files import HadoopPath


def create_places_df(spark, *names):
    return table(
        spark,
        "search_places",
        [{"provider": "grubhub", "place": name} for name in names],
    )


def listed(catalog, table_name="search_places"):
    return column(catalog.read(table_name), "place", order="place")


def test_commit_is_atomic_and_old_snapshots_stay_readable(spark, catalog, tmp_path):
    catalog.adopt(
        write_tables(tmp_path / "data", search_places=[{"place": "a"}]),
        ["search_places"],
    )
    old_snapshot = catalog.snapshot()
    with catalog.transaction() as txn:
        txn.append("added", txn.append("search_places", create_places_df(spark, "b")))
        assert listed(txn) == ["a", "b"]
        txn.replace("search_places", create_places_df(spark, "c"))
        assert listed(catalog) == ["a"] and not catalog.snapshot().has("added")
    assert (listed(catalog), listed(catalog, "added"), listed(old_snapshot)) == (
        ["c"],
        ["b"],
        ["a"],
    )


def test_failed_transaction_commits_nothing(spark, catalog):
    with pytest.raises(ZeroDivisionError), catalog.transaction() as txn:
        run_concurrently(
            spark,
            lambda: txn.append("search_places", create_places_df(spark, "a")),
            lambda: 1 / 0,
        )
    assert catalog.snapshot().version == 0 and listed(catalog) == []


def test_second_commit_of_concurrent_transactions_fails(spark, catalog):
    with pytest.raises(FileExistsError), catalog.transaction() as slow_txn:
        slow_txn.append("search_places", create_places_df(spark, "slow"))
        with catalog.transaction() as fast_txn:
            fast_txn.append("search_places", create_places_df(spark, "fast"))
    assert listed(catalog) == ["fast"]


def test_rejects_legacy_manifest_format(spark, catalog):
    HadoopPath(spark, f"{catalog.root}/versions/1.json").publish_text(
        '{"version": 1, "marks": {}, "tables": {}}'
    )
    with pytest.raises(ValueError, match="older format"):
        catalog.snapshot()


def test_added_columns_are_null_for_existing_rows(spark, catalog):
    with catalog.transaction() as txn:
        txn.append("search_places", create_places_df(spark, "a"))
        txn.widen("search_places", StructType.fromDDL("note string"))
    assert collect_rows(catalog.read("search_places")) == [
        {"provider": "grubhub", "place": "a", "note": None}
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert workspace.get_checkpoint_dir(spark).removeprefix("file:") in file


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, key, default=None: {"spark.master": "yarn"}.get(key),
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(spark)
