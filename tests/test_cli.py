import pytest
from pyspark.sql.functions import col

from tests.helpers import capture, column, record, write_tables
from venuelake import cli
from venuelake.jobs import streams


def test_commands_run_end_to_end_from_init_to_passing_audit(spark, catalog, tmp_path):
    results = [
        {"restaurant_id": "b", "name": "DINER", "address": {"street_address": "1 Oak"}}
    ]
    input_dir = write_tables(
        tmp_path / "data",
        restaurants=[
            {
                "id": 1,
                "name": "Diner",
                "address": "1 Oak ,",
                "types": "[]",
                "images": "[]",
                "open_closed_time": "{}",
            },
            # This row's JSON is intentionally malformed; the merge removes the row.
            {"id": 2, "name": "Diner", "address": "1 Oak ,", "types": "['a']"},
        ],
        captures=[
            capture(1, "grubhub", "listing", "Elm", {"results": results}),
            capture(2, "grubhub", "detail", "b", {}),
        ],
        spider_records=[
            record(1, {"SHEET": "restaurants", "uuid": "c", "name": "Other"})
        ],
    )

    def run_cli(command, *args):
        return cli.main([command, "--catalog", catalog.root, *map(str, args)])

    assert run_cli("init", "--data", input_dir) == 0
    assert run_cli("audit", "--report", tmp_path / "before") == 1
    failures_df = spark.read.parquet(str(tmp_path / "before"))
    types_failures_df = failures_df.filter(col("column_name") == "types")
    assert types_failures_df.select("id", "rule", "text").collect() == [
        (2, "malformed", "['a']")
    ]

    assert (
        run_cli("archive", "--data", input_dir, "--report", tmp_path / "unreadable")
        == 0
    )
    assert run_cli("ingest", "--provider", "grubhub") == 0
    assert run_cli("load", "--data", input_dir) == 0
    assert column(catalog.read("restaurants"), "name") == [
        "Diner",
        "Diner",
        "DINER",
        "Other",
    ]
    assert run_cli("merge") == 0
    assert column(catalog.read("restaurants"), "id") == [1, 4]
    assert run_cli("audit", "--report", tmp_path / "after") == 0


def test_stream_rerun_does_not_reprocess_files(catalog, tmp_path):
    input_dir = write_tables(
        tmp_path / "data",
        rating_log=[{"id": 1, "provider": "grubhub", "uuid": "a", "rating": 4.0}],
    )
    command = [
        "stream",
        "ratings",
        "--catalog",
        catalog.root,
        "--inbox",
        f"{input_dir}/rating_log*",
    ]
    assert cli.main([*command, "--files-per-batch", "1"]) == 0
    assert cli.main(command) == 0
    assert streams.CURRENT_RATINGS.read(catalog.snapshot()).select(
        "rating", "observations"
    ).collect() == [(4.0, 1)]


def test_query_writes_results_to_output_path(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "data", restaurants=[{"id": 1, "description": "<b>Open</b> late"}]
    )
    assert (
        cli.main(
            [
                "query",
                "html_to_text",
                "--data",
                input_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert column(spark.read.parquet(str(tmp_path / "out")), "text") == ["Open\nlate"]


def test_rejects_unknown_provider():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["ingest", "--catalog", "anywhere", "--provider", "unknown"]
        )
