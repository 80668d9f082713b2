"""Tests for capture archives, saved pages and capture triage."""

from datetime import datetime

from tests.helpers import assert_same_rows, capture, column, collect_rows, table
from venuelake.jobs import crawls
from venuelake.jobs.crawls import archive_and_verify, triage

SPECIAL_CHARS_TEXT = "é🍕 \"'\\ \r\n\N{LINE SEPARATOR}\0 "
CAPTURES = [
    capture(
        1,
        "grubhub",
        "detail",
        "a",
        SPECIAL_CHARS_TEXT,
        fetched_at=datetime(2024, 3, 10, 2, 30, 0, 1),
    ),
    capture(2, "yelp_com", "menu", "", "", chain=""),
    capture(3, "007", "a/b=c", "a", None, status=None),
    capture(4, "", "", "a", "x"),
]


def test_archive_deduplicates_captures_and_rejects_malformed_lines(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    crawls.write_archive(table(spark, "captures", CAPTURES[:2]), str(archive_dir))
    # Add deliberately malformed lines.
    (archive_dir / "provider=grubhub" / "kind=detail" / "damaged.json").write_text(
        '{"capture_id": 9, "bo\n{"run_id": 1}\n'
    )
    restored_df = archive_and_verify(
        table(spark, "captures", CAPTURES), str(archive_dir), str(tmp_path / "rejects")
    )
    assert_same_rows(restored_df, table(spark, "captures", CAPTURES))
    rejects = collect_rows(spark.read.parquet(str(tmp_path / "rejects")))
    assert len(rejects) == 2 and '{"capture_id": 9, "bo' in [
        row["line"] for row in rejects
    ]
    assert all(row["file_path"].endswith("damaged.json") for row in rejects)


def test_reads_saved_pages_from_nested_directories(spark, tmp_path):
    (tmp_path / "site").mkdir()
    (tmp_path / "site" / "a.html").write_bytes("<h1>é".encode() + b"\xff")
    (tmp_path / "notes.txt").write_text("skipped")
    assert column(crawls.read_saved_pages(spark, str(tmp_path)), "html", "url") == [
        "<h1>é\N{REPLACEMENT CHARACTER}"
    ]


def test_triage_preserves_bodies_of_quarantined_captures(spark, tmp_path):
    captures = [capture(n, "grubhub", "detail", "a", {"try": n}) for n in (1, 2)]
    triage(table(spark, "captures", captures), str(tmp_path / "out"))
    by_verdict = {
        v: spark.read.parquet(str(tmp_path / "out" / f"verdict={v}")).first()
        for v in ("ok", "quarantine")
    }
    assert [(row.state, row.body) for row in by_verdict.values()] == [
        ("ok", '{"try": 2}'),
        ("superseded", '{"try": 1}'),
    ]
