import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import generate_text, create_df_with_conflicting_columns
from venuelake.llm import warc

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including one whose body mimics a WARC record and one whose URL attempts header injection.
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>é</p>"),
    (7, "http://b.example/é x\r\nWARC-Type: revisit", "<p>é</p>"),
    (3, None, "<p>é</p>"),
    (None, "http://c.example/", "<p>é</p>"),
    (4, "http://d.example/", None),
    (5, "http://e.example/", ""),
    (6, "http://f.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (-8, "http://g.example/", "long " * 1_500_000),
]


def expected_rows(pages):
    max_id_by_html = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is not None, page[0])
    ):
        max_id_by_html[html or ""] = page_id
    for page_id, _, html in pages:
        payload = (html or "").encode()
        response_id = max_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )


def record_bytes(records_df):
    return sorted(
        row.warc_header + row.http_header + row.payload for row in records_df.collect()
    )


def test_sample_pages_round_trip(spark, data_dir):
    pages = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    ]
    assert Counter(
        map(tuple, warc.warc_round_trip(spark, data_dir).collect())
    ) == Counter(expected_rows(pages))


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_revisits_refer_to_max_page_id_and_rows_are_deduplicated(
    spark, tmp_path, pages
):
    create_df_with_conflicting_columns(
        spark, pages + pages[:2], PAGE_SCHEMA
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert Counter(
        map(tuple, warc.warc_round_trip(spark, str(tmp_path)).collect())
    ) == Counter(expected_rows(pages))


def test_external_records_are_restored_byte_for_byte_and_stored_once(spark, tmp_path):
    def build_record(warc_type, record_id, block):
        fields = b"warc-type:%s\r\nWARC-Record-ID: <urn:%s>\r\nX-Odd:  \xff\r\nContent-Type: application/http"
        return (
            b"WARC/1.0\r\n"
            + fields % (warc_type, record_id)
            + b"\r\ncontent-length: %d\r\n\r\n" % len(block)
            + block
        )

    originals = [
        build_record(b"request", b"a", b"GET / HTTP/1.1\r\n\r\n"),
        build_record(
            b"response", b"b", b"HTTP/1.1 200 OK\r\nAge: 1\r\n\r\n\x89PNG\xff"
        ),
        build_record(
            b"response", b"c", b"HTTP/1.1 200 OK\r\nAge: 2\r\n\r\n\x89PNG\xff"
        ),
    ]
    (tmp_path / "in.warc.gz").write_bytes(
        b"".join(gzip.compress(original + b"\r\n\r\n") for original in originals)
    )
    records_df = warc.read_warc_files(spark, f"{tmp_path}/in.warc.gz")
    archive_dir = f"{tmp_path}/archive"
    warc.store_records(records_df.filter(col("position") == 1), archive_dir)
    warc.store_records(records_df, archive_dir)
    assert sorted(pq.read_table(f"{archive_dir}/payloads")["payload"].to_pylist()) == [
        b"",
        b"\x89PNG\xff",
    ]
    assert record_bytes(warc.restore_records(spark, archive_dir)) == originals
    assert (
        record_bytes(warc.restore_records(spark, archive_dir, min_revisit_bytes=6))
        == originals
    )

    warc.write_warc_files(
        warc.restore_records(spark, archive_dir, min_revisit_bytes=5), f"{tmp_path}/out"
    )
    output = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("part-*")
    )
    assert originals[0] + b"\r\n\r\n" in output and originals[2] + b"\r\n\r\n" in output
    assert (
        b"WARC-Refers-To: <urn:c>\r\nContent-Length: 27\r\n\r\nHTTP/1.1 200 OK\r\nAge: 1\r\n\r\n\r\n\r\n"
        in output
    )
    assert output.count(b"PNG") == 1


def test_each_record_is_written_as_separate_gzip_member(spark, tmp_path):
    pages = [*EDGE_CASE_PAGES, (9, "http://h.example/", "x" * 2**24)]
    records_df = warc.response_records(spark.createDataFrame(pages, PAGE_SCHEMA))
    warc.write_warc_files(
        records_df.coalesce(1), f"{tmp_path}/out", file_bytes=20_000, rename=True
    )

    files = sorted((tmp_path / "out").glob("part-*"))
    members = []
    for file in files:
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert [file.name.endswith(".warc.gz") for file in files] == [True, True]
    assert sorted(filter(None, members)) == [
        record + b"\r\n\r\n" for record in record_bytes(records_df)
    ]
    assert record_bytes(warc.read_warc_files(spark, f"{tmp_path}/out")) == record_bytes(
        records_df
    )


def test_file_size_is_bounded_with_skewed_record_sizes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_ROW_BYTES", 2000)
    pages = [
        (i, None, generate_text(i, 1500 if i % 3 == 0 else 20)) for i in range(100)
    ]
    records_df = warc.response_records(spark.createDataFrame(pages, PAGE_SCHEMA))
    warc.write_warc_files(records_df.coalesce(1), f"{tmp_path}/out", file_bytes=20_000)
    max_record_size = max(
        len(gzip.compress(record)) for record in record_bytes(records_df)
    )
    assert (
        max(file.stat().st_size for file in (tmp_path / "out").glob("part-*"))
        <= 20_000 + max_record_size
    )
    assert record_bytes(warc.read_warc_files(spark, f"{tmp_path}/out")) == record_bytes(
        records_df
    )


def test_null_record_fields_are_treated_as_empty(spark, tmp_path):
    header = b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n"
    schema = "position long, warc_header binary, http_header binary, payload binary, payload_key int"
    records_df = spark.createDataFrame(
        [(None, header, None, None, 1), (None,) * 5], schema
    )
    for _ in range(2):
        warc.store_records(records_df, f"{tmp_path}/archive")
    assert record_bytes(warc.restore_records(spark, f"{tmp_path}/archive")) == [
        b"",
        header,
    ]

    warc.write_warc_files(records_df, f"{tmp_path}/out")
    assert record_bytes(warc.read_warc_files(spark, f"{tmp_path}/out")) == [header]


def test_corrupt_data_fails_job(spark, tmp_path):
    # The payloads and the file are corrupted on purpose.
    records_df = warc.response_records(
        spark.createDataFrame(EDGE_CASE_PAGES[:1], PAGE_SCHEMA)
    )
    with pytest.raises(Exception, match="does not match the digest"):
        warc.store_records(
            records_df.withColumn("payload", lit(b"other")), f"{tmp_path}/refused"
        )

    warc.store_records(records_df, f"{tmp_path}/sound")
    spark.read.parquet(f"{tmp_path}/sound/headers").write.parquet(
        f"{tmp_path}/altered/headers"
    )
    payloads_df = spark.read.parquet(f"{tmp_path}/sound/payloads")
    payloads_df.withColumn("payload", lit(b"other")).write.parquet(
        f"{tmp_path}/altered/payloads"
    )
    with pytest.raises(Exception, match="missing or altered"):
        warc.restore_records(spark, f"{tmp_path}/altered").collect()

    (tmp_path / "cut.warc").write_bytes(record_bytes(records_df)[0][:-3])
    with pytest.raises(Exception, match="cut off"):
        warc.read_warc_files(spark, f"{tmp_path}/cut.warc").collect()
