"""A content-addressed archive of WARC records, with readers and writers for WARC files.

A *record* is a row of ``position`` (its capture order), ``warc_header``, ``http_header`` and ``payload``.
Concatenating the last three gives its exact bytes. An archive is a directory containing two tables:

    payloads/   deduplicated payloads, keyed by SHA-256
    headers/    each record's exact headers, and the SHA-256 of its payload

Joining the two reconstructs the records. Every payload is validated against its digest on both write and
read, and a mismatch fails the job instead of propagating corrupt data.
"""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    decode,
    encode,
    format_string,
    get,
    length,
    lit,
    lpad,
    md5,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    transform,
    translate,
    when,
)

from venuelake.llm.corpus import freeing_shuffles
from venuelake.sources.files import HadoopPath
from venuelake.sources.workspace import materialize, scratch_folder

_RECORD_PARTS = ("warc_header", "http_header", "payload")
_RECORD_END = "\r\n\r\n"
# Headers are edited as Latin-1, which maps every byte to one character and back.
_BYTES_AS_TEXT = "ISO-8859-1"
_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 2**20


def response_records(
    pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build a response record for each page (``page_id``, ``url``, ``html``), using its id as ``position``.

    The id is also stored in a ``Page-ID`` field. Null html becomes an empty payload, a null URL is written as
    ``about:blank``, and a null id leaves the field empty. Spaces, tabs and line breaks in a URL are percent-encoded.
    The record id is derived from the row, so duplicate rows produce identical records. Extra columns are ignored.
    """
    target_uri = coalesce("url", lit("about:blank"))
    for character in " \t\r\n":
        target_uri = replace(target_uri, lit(character), lit(f"%{ord(character):02X}"))
    http_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    responses = pages.select(
        col("page_id").cast("long").alias("position"),
        target_uri.alias("target"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumns(
        {
            "digest": _sha1_base32(col("payload")),
            "http_header": format_string(http_template, length("payload")),
        }
    )

    page_id = coalesce(col("position").cast("string"), lit(""))
    record_id_hash = md5(concat_ws(" ", page_id, "target", "digest", lit(captured_at)))
    warc_header = format_string(
        "WARC/1.1\r\n"
        "WARC-Type: response\r\n"
        "WARC-Record-ID: <urn:uuid:%s>\r\n"
        "WARC-Date: %s\r\n"
        "WARC-Target-URI: %s\r\n"
        "WARC-Payload-Digest: sha1:%s\r\n"
        "Page-ID: %s\r\n"
        "Content-Type: application/http; msgtype=response\r\n"
        "Content-Length: %d\r\n\r\n",
        regexp_replace(
            record_id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
        ),
        lit(captured_at),
        "target",
        "digest",
        page_id,
        length("http_header") + length("payload"),
    )
    return responses.select(
        "position",
        warc_header.cast("binary").alias("warc_header"),
        col("http_header").cast("binary"),
        "payload",
    )


def store_records(records: DataFrame, archive: str) -> None:
    """Append records to an archive, creating it if it does not exist.

    Records are deduplicated, and anything already in the archive is skipped. Payloads are written first,
    so an interrupted job leaves no orphaned headers and is safe to rerun. The job fails if a response's
    payload does not match its declared Base32 SHA-1 digest.

    Null headers and payloads are stored as empty, ``position`` may be null, and extra columns are ignored.
    Each payload is stored as a single value, so it must be under 2 GB and a few copies must fit in task memory.
    """
    spark = records.sparkSession
    records = records.select(
        "position", *(coalesce(part, lit(b"")).alias(part) for part in _RECORD_PARTS)
    )
    declared_digest = regexp_extract(
        header_field("WARC-Payload-Digest"), "^sha1:([A-Z2-7]{32})$", 1
    )
    is_corrupt = (header_field("WARC-Type") == "response") & ~declared_digest.isin(
        "", _sha1_base32(col("payload"))
    )
    error_message = concat_ws(
        " ",
        lit("payload does not match the digest declared by"),
        header_field("WARC-Record-ID"),
    )
    payload_key = sha2("payload", 256)

    verified_key = when(is_corrupt, raise_error(error_message)).otherwise(payload_key)
    payloads = records.select(
        verified_key.alias("payload_key"), "payload"
    ).dropDuplicates(["payload_key"])
    headers = records.select(
        sha2(concat(*_RECORD_PARTS), 256).alias("record_key"),
        "position",
        "warc_header",
        "http_header",
        payload_key.alias("payload_key"),
        length("payload").alias("payload_bytes"),
    )
    headers = headers.groupBy(*headers.drop("position").columns).agg(
        F.max("position").alias("position")
    )

    for name, df, key in (
        ("payloads", payloads, "payload_key"),
        ("headers", headers, "record_key"),
    ):
        path = f"{archive}/{name}"
        if HadoopPath(spark, path).exists():
            df = df.join(
                spark.read.schema(df.schema).parquet(path).select(key), key, "left_anti"
            )
        df.write.mode("append").parquet(path, compression="zstd")


def restore_records(
    spark: SparkSession, archive: str, min_revisit_bytes: int | None = None
) -> DataFrame:
    """An archive's records, byte for byte. Reading them fails if a payload is missing or altered.

    With ``min_revisit_bytes``, responses that share a payload of at least that size are deduplicated:
    the one with the highest position stays, ties going to the higher record id, and the others become
    revisit records that refer to it.
    """
    headers = spark.read.parquet(f"{archive}/headers")
    payloads = spark.read.parquet(f"{archive}/payloads")
    revisits = None
    if min_revisit_bytes is not None:
        headers, revisits = _split_off_revisits(headers, min_revisit_bytes)

    digest_matches = sha2("payload", 256) == col("payload_key")
    error_message = concat(lit("payload is missing or altered: "), "payload_key")
    records = headers.join(payloads, "payload_key", "left").select(
        "position",
        "warc_header",
        "http_header",
        when(digest_matches, col("payload"))
        .otherwise(raise_error(error_message))
        .alias("payload"),
    )
    return records if revisits is None else records.unionByName(revisits)


def _split_off_revisits(
    headers: DataFrame, min_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the headers of records that keep their payload, and revisit records that replace the duplicates."""
    is_eligible = header_field("WARC-Type").eqNullSafe("response") & (
        col("payload_bytes") >= min_bytes
    )
    sort_key = struct(
        "position", header_field("WARC-Record-ID").alias("record_id"), "record_key"
    )
    originals = (
        headers.filter(is_eligible)
        .groupBy(col("payload_key").alias("shared_key"))
        .agg(F.max(sort_key).alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    # Joining against a materialized table lets AQE split partitions skewed by a very common payload.
    joined = headers.join(
        materialize(originals), col("payload_key").eqNullSafe(col("shared_key")), "left"
    )
    is_revisit = (
        col("original").isNotNull()
        & (col("record_key") != col("original.record_key"))
        & is_eligible
    )

    replaced_fields_pattern = (
        r"(?i)\r\n(WARC-Type|WARC-Block-Digest|Content-Length):[^\r\n]*|\r\n\r\n\z"
    )
    revisit_header = format_string(
        "%s\r\n"
        "WARC-Type: revisit\r\n"
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
        "WARC-Refers-To: %s\r\n"
        "Content-Length: %d\r\n\r\n",
        regexp_replace(
            decode("warc_header", _BYTES_AS_TEXT), replaced_fields_pattern, ""
        ),
        "original.record_id",
        length("http_header"),
    )
    revisits = joined.filter(is_revisit).select(
        "position",
        encode(revisit_header, _BYTES_AS_TEXT).alias("warc_header"),
        "http_header",
        lit(b"").alias("payload"),
    )
    return joined.filter(~is_revisit).select(headers.columns), revisits


def write_warc_files(
    records: DataFrame, output_dir: str, file_bytes: int = 2**27, rename: bool = False
) -> None:
    """Write records to a new directory as gzipped WARC files of at most ``file_bytes``, plus one oversized record.

    Each record is a separate gzip member so that archive tools can seek to it. Members are written with Spark's
    text writer, which preserves their bytes and commits each file exactly once, even if tasks are retried. It
    names the files ``part-*.txt``. For tools that rely on the extension, ``rename`` changes it to ``.warc.gz``
    one file at a time; on an object store this copies each file.

    Null HTTP headers and payloads are treated as empty. Rows without a WARC header are skipped.
    """
    row_bytes = min(_ROW_BYTES, file_bytes)
    empty_member = gzip.compress(b"", mtime=0)

    def build_output_batch(members: bytes) -> pa.RecordBatch:
        # The writer's NUL line separator supplies each row's last byte: the most significant byte of the last
        # record's size. That byte is nonzero for records of 16 MiB or more, so end those rows with an empty member.
        terminated = members + empty_member if members[-1] else members
        # The writer limits files by row count, so pad an oversized row with empty members in proportion to its size.
        rows = [terminated] + [empty_member] * ((len(terminated) - 1) // row_bytes)
        return pa.record_batch(
            {"members": pa.array([row[:-1] for row in rows], pa.binary())}
        )

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        for record in (record for batch in batches for record in batch[0]):
            member = gzip.compress(record.as_py(), compresslevel=6, mtime=0)
            if buffer and len(buffer) + len(member) > row_bytes:
                yield build_output_batch(bytes(buffer))
                buffer.clear()
            buffer += member
        if buffer:
            yield build_output_batch(bytes(buffer))

    serialized_record = concat(
        *(coalesce(part, lit(b"")) for part in _RECORD_PARTS), lit(_RECORD_END.encode())
    )
    df = records.filter(length("warc_header") > 0).select(
        serialized_record.alias("record")
    )
    writer = (
        df.mapInArrow(compress_records, "members binary")
        .select(col("members").cast("string"))
        .write
    )
    writer.option("maxRecordsPerFile", file_bytes // row_bytes).text(
        output_dir, compression="none", lineSep="\0"
    )
    if rename:
        HadoopPath(records.sparkSession, output_dir).change_suffixes(".txt", ".warc.gz")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, with their source ``file`` and ``position`` within it.

    Each task loads one raw file into memory and decompresses it record by record. A truncated or non-WARC
    file fails the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _parse_records(file, content.as_py()):
                    buffer.append(record)
                    buffered_bytes += len(record["warc_header"]) + len(
                        record["payload"]
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        parse_files,
        "file string, position long, warc_header binary, http_header binary, payload binary",
    )


def _parse_records(file: str, content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 2**20)
    for position, version_line in enumerate(stream):
        lines = [version_line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        if not version_line.startswith(b"WARC/") or not length_match:
            raise ValueError(f"record {position} of {file} has no WARC header")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_RECORD_END)) != _RECORD_END.encode():
            raise ValueError(f"record {position} of {file} is cut off")

        http_header_end = block.find(b"\r\n\r\n")
        is_http = http_header_end >= 0 and re.search(
            rb"(?i)\r\nContent-Type:[ \t]*application/http", header
        )
        payload_start = http_header_end + 4 if is_http else 0
        yield {
            "file": file,
            "position": position,
            "warc_header": header,
            "http_header": block[:payload_start],
            "payload": block[payload_start:],
        }


def header_field(name: str) -> Column:
    """Extract a field's value from ``warc_header``, or null if it is missing or empty."""
    header = col("warc_header").cast("string")
    return get(
        regexp_extract_all(header, lit(rf"\r\n(?i:{name}):[ \t]*+([^\r\n]+)")), 0
    )


def _sha1_base32(payload: Column) -> Column:
    """Return the payload's Base32-encoded SHA-1 digest.

    Each group of ten hex digits becomes eight base-32 digits, translated from conv()'s alphabet to the standard one.
    """
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, export them as WARC files with revisits, and read those back into per-page metadata.

    Size and digest describe the full payload; a revisit takes them from the page it ``refers_to``.
    The archive and WARC files are deleted after they have been read back.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    with scratch_folder(spark, "warc") as temp_dir, freeing_shuffles(spark):
        store_records(response_records(pages), f"{temp_dir}/archive")
        write_warc_files(
            restore_records(spark, f"{temp_dir}/archive", min_revisit_bytes=0),
            f"{temp_dir}/files",
        )
        record_metadata = materialize(
            read_warc_files(spark, f"{temp_dir}/files").select(
                header_field("Page-ID").cast("long").alias("page_id"),
                length("payload").cast("long").alias("payload_bytes"),
                _sha1_base32(col("payload")).alias("payload_digest"),
                header_field("WARC-Type").alias("record_type"),
                coalesce(
                    header_field("WARC-Refers-To"), header_field("WARC-Record-ID")
                ).alias("response_id"),
            )
        )

    responses = record_metadata.filter(col("record_type") == "response")
    revisits = (
        record_metadata.filter(col("record_type") == "revisit")
        .select("page_id", "record_type", "response_id")
        .join(
            responses.withColumnRenamed("page_id", "refers_to").drop("record_type"),
            "response_id",
            "left",
        )
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response_id")
