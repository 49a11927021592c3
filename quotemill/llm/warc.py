"""Read and write WARC archives (ISO 28500), with one gzip member per record."""

import hashlib
import math
import re
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.sources.files import Folder

ARCHIVE_BYTES = 16 << 20

_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/1."
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_TARGET_URI_PATTERN = re.compile(
    rb"\r\nWARC-Target-URI:[ \t]*([^\r\n]*)", re.IGNORECASE
)
_MAX_HEADER_BYTES = 1 << 16
_INFLATE_CHUNK_BYTES = 1 << 13


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write each ``page_id``, ``url`` and ``html`` row to a new folder as a WARC resource record.

    Pages are hash-partitioned into archives of about ``archive_bytes`` uncompressed, with one file
    per ``archive=<number>/`` directory. Output is byte-for-byte deterministic. A null html or url
    is written as empty, and rows are not deduplicated. ``fetched_at`` must be in UTC.
    """
    records = pages.select(_build_record(fetched_at).alias("record"))
    total_bytes = records.agg(F.sum(F.octet_length("record"))).first()[0] or 1
    num_archives = math.ceil(total_bytes / archive_bytes)
    members = records.select(
        F.arrow_udf(_compress_records, "BINARY")("record").alias("member")
    )
    members = members.withColumn(
        "archive", F.pmod(F.hash("member"), F.lit(num_archives))
    )
    sorted_members = members.repartitionById(
        num_archives, "archive"
    ).sortWithinPartitions("archive", "member")
    # Spark's text writer preserves raw bytes, commits atomically and supports any storage backend.
    # It always appends a line separator, so use that to restore each member's trailing zero byte.
    lines = sorted_members.select("archive", F.col("member").cast("string"))
    lines.write.partitionBy("archive").text(folder, lineSep="\0")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under a folder into a row of ``archive`` (relative path) and ``content``.

    Each file is read in full by a single task. Spark's non-deterministic part file names are
    stripped from the paths.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    relative_path = F.substr("path", F.lit(len(Folder(spark, folder).path) + 2))
    archive = F.regexp_replace(relative_path, r"/part-\d+-[0-9a-f-]{36}[^/]*$", "")
    return files.select(archive.alias("archive"), "content")


def index_records(archives: DataFrame) -> DataFrame:
    """Return one row per record with ``offset``, ``length``, SHA-256 ``digest`` and ``target_uri``.

    Existing columns with those names are replaced, ``content`` is dropped and the rest pass
    through. Records may be uncompressed or gzip members. Each unparseable byte range becomes a row
    with a null ``target_uri``, so the index covers every byte. Null or empty content yields no rows.
    """
    fields = "offset: BIGINT, length: BIGINT, digest: BINARY, target_uri: STRING"
    records = F.arrow_udf(_index_archives, f"ARRAY<STRUCT<{fields}>>")("content")
    base_df = archives.drop("offset", "length", "digest", "target_uri")
    return base_df.select("*", F.inline(records)).drop("content")


def _build_record(fetched_at: datetime) -> Column:
    block = F.coalesce("html", F.lit(""))
    # Percent-encode line breaks in the URL, which would otherwise terminate the header early.
    target_uri = F.regexp_replace(
        F.regexp_replace(F.nvl("url", F.lit("")), "\r", "%0D"), "\n", "%0A"
    )
    record_hash = F.md5(F.concat_ws(" ", "page_id", target_uri, F.md5(block)))
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    header_template = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        "WARC-Record-ID: <urn:uuid:%s>\r\n"
        f"WARC-Date: {fetched_at:%Y-%m-%dT%H:%M:%SZ}\r\n"
        "WARC-Target-URI: %s\r\n"
        "WARC-Block-Digest: sha256:%s\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        "Content-Length: %d\r\n"
        "\r\n"
    )
    header = F.format_string(
        header_template, uuid, target_uri, F.sha2(block, 256), F.octet_length(block)
    )
    return F.concat(header, block, F.lit(_BLANK_LINE.decode())).cast("binary")


def _compress_records(records: pa.Array) -> pa.Array:
    """Compress each record into a gzip member and strip the trailing zero byte.

    That byte is the most significant byte of the uncompressed size. It is nonzero for records of
    16 MiB or more, so an empty member is appended to those to supply the trailing zero.
    """
    members = (zlib.compress(record, 1, _GZIP_WBITS) for record in records.to_pylist())
    empty_member = zlib.compress(b"", 1, _GZIP_WBITS)
    return pa.array(
        [(member + empty_member if member[-1] else member)[:-1] for member in members]
    )


def _index_archives(contents: pa.Array) -> pa.Array:
    fields = {"offset": pa.int64(), "length": pa.int64(), "digest": pa.binary()}
    rows = [list(_split_records(content.as_py() or b"")) for content in contents]
    return pa.array(rows, pa.list_(pa.struct(fields | {"target_uri": pa.string()})))


def _split_records(content: bytes) -> Iterator[tuple]:
    def build_row(start: int, end: int, target_uri: str | None) -> tuple:
        return (
            start,
            end - start,
            hashlib.sha256(content[start:end]).digest(),
            target_uri,
        )

    start_pattern = re.compile(b"|".join(map(re.escape, (_GZIP_START, _RECORD_START))))
    last_end = search_pos = 0
    while match := start_pattern.search(content, search_pos):
        read_record = (
            _read_gzip_member if match[0] == _GZIP_START else _read_uncompressed_record
        )
        end, prefix = read_record(content, match.start())
        if not prefix.startswith(_RECORD_START):
            search_pos = match.end()
            continue
        if last_end < match.start():
            yield build_row(last_end, match.start(), None)
        uri_match = _TARGET_URI_PATTERN.search(prefix.partition(_BLANK_LINE)[0])
        yield build_row(
            match.start(),
            end,
            uri_match[1].decode(errors="replace") if uri_match else "",
        )
        last_end = search_pos = end
    if last_end < len(content):
        yield build_row(last_end, len(content), None)


def _read_gzip_member(content: bytes, start: int) -> tuple[int, bytes]:
    """Return a gzip member's end offset and decompressed prefix (empty if it is corrupt)."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    end = start
    while not decompressor.eof and end < len(content):
        chunk = content[end : end + _INFLATE_CHUNK_BYTES]
        end += len(chunk)
        try:
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
        except zlib.error:
            break
    return end - len(decompressor.unused_data), prefix if decompressor.eof else b""


def _read_uncompressed_record(content: bytes, start: int) -> tuple[int, bytes]:
    """Return a record's end offset and header (empty if Content-Length is missing or wrong)."""
    separator_pos = content.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    header = (
        content[start : separator_pos + len(_BLANK_LINE)] if separator_pos >= 0 else b""
    )
    length_match = _CONTENT_LENGTH_PATTERN.search(header)
    end = start + len(header) + (int(length_match[1]) if length_match else 0)
    is_complete = length_match and content[end : end + len(_BLANK_LINE)] == _BLANK_LINE
    return end + len(_BLANK_LINE), header if is_complete else b""
