"""Test that streaming jobs produce the same tables after a restart and micro-batch replay."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.expected import expected_rows
from tests.helpers import assert_same_rows
from venuelake.jobs import streams
from venuelake.jobs.loading import outcomes
from venuelake.schemas import CATALOG_TABLES, SCHEMAS
from venuelake.sources.files import HadoopPath

# Reference query name -> (source table, streaming job, output reader).
STREAMS = {
    "stream_load_records": ("spider_records", streams.follow_records, outcomes),
    "stream_crawl_health": (
        "captures",
        streams.watch_crawl_health,
        streams.CRAWL_HEALTH.read,
    ),
    "stream_current_ratings": (
        "rating_log",
        streams.track_current_ratings,
        streams.CURRENT_RATINGS.read,
    ),
    "stream_dedup_menu": (
        "menu_items",
        streams.dedup_menu,
        streams.DISTINCT_MENU_ITEMS.read,
    ),
    "stream_assemble_restaurants": (
        "captures",
        streams.assemble_restaurants,
        streams.progress_table("yelp_com").read,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_replay_is_idempotent_after_crash_between_write_and_checkpoint(
    spark, catalog, small_data_dir, tmp_path, monkeypatch, name
):
    source, job, read_output = STREAMS[name]
    catalog.adopt(small_data_dir, [*CATALOG_TABLES, "geocodes"])
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    rows = pq.read_table(f"{small_data_dir}/{source}.parquet")
    # Only the loader requires ordered input; the other jobs receive the later half first.
    rows = rows.sort_by(
        [
            (
                rows.column_names[0],
                "ascending" if source == "spider_records" else "descending",
            )
        ]
    )
    midpoint = len(rows) // 2

    def run_stream():
        job(
            spark.readStream.schema(SCHEMAS[source]).parquet(str(inbox)), catalog
        ).awaitTermination()

    def publish_and_crash(path, content, publish=HadoopPath.publish_text):
        publish(path, content)
        # The loader's first commit only indexes the adopted tables.
        if source != "spider_records" or "loaded_restaurants" in content:
            raise InterruptedError

    pq.write_table(rows[:midpoint], inbox / "first.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(HadoopPath, "publish_text", publish_and_crash)
        run_stream()
    # Overlap the spider record batches to simulate at-least-once delivery.
    pq.write_table(
        rows[midpoint - 5 if source == "spider_records" else midpoint :],
        inbox / "second.parquet",
    )
    run_stream()

    expected = expected_rows(name, small_data_dir)
    assert_same_rows(read_output(catalog.snapshot()).select(*expected[0]), expected)
    for table_name in CATALOG_TABLES:
        assert (
            catalog.read(table_name)
            .groupBy("id")
            .count()
            .filter(col("count") > 1)
            .isEmpty()
        )


def test_stream_with_trigger_interval_keeps_running_when_idle(spark, catalog, tmp_path):
    (tmp_path / "inbox").mkdir()
    ratings_df = spark.readStream.schema(SCHEMAS["rating_log"]).parquet(
        str(tmp_path / "inbox")
    )
    query = streams.track_current_ratings(ratings_df, catalog, every="1 second")
    try:
        query.processAllAvailable()
        assert not query.awaitTermination(1)
    finally:
        query.stop()
