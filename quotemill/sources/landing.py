"""Landing zone for quote documents: ``<root>/shard=<n>/stock=<symbol>/<document_id>.json``.

Symbols are URL-encoded, and split across nested ``more=`` directories if too long for one name.
Sharding limits the number of symbols per directory and lets read tasks list files in parallel.
Tasks access the files through PyArrow, using PyArrow's credentials.
"""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.skew import get_shuffle_partitions
from quotemill.sources.files import Folder

SHARDS = 64
# Object stores have high latency but handle many concurrent requests.
_MAX_OPEN_FILES = 16
_FILES_PER_BATCH = 256
_MAX_NAME_LENGTH = 200
_FILE_PATTERN = r"/stock=([^/]*(?:/more=[^/]+)*)/(-?\d+)\.json$"


def land_documents(documents: DataFrame, root: str, shards: int = SHARDS) -> int:
    """Write each non-empty body as a UTF-8 file from the executors and return the file count."""
    folder = Folder(documents.sparkSession, root)
    symbol_expr = f"regexp_replace(url_encode(stock), '(.{{{_MAX_NAME_LENGTH}}})(?=.)', '$1/more=')"
    files = documents.filter("body != ''").selectExpr(
        f"concat('shard=', pmod(xxhash64(stock), {shards}), '/stock=', {symbol_expr}) AS folder",
        "concat(document_id, '.json') AS name",
        "CAST(body AS BINARY) AS content",
    )
    repartitioned = files.repartition(
        get_shuffle_partitions(documents.sparkSession), "name"
    )
    batch_counts = repartitioned.mapInArrow(
        partial(_write_files, folder.uri), "files BIGINT"
    )
    file_count = batch_counts.selectExpr("coalesce(sum(files), 0)").first()[0]
    if not folder.exists("_SUCCESS"):
        folder.create_text("_SUCCESS", "")
    return file_count


def read_landed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read each landed file's ``body``, with ``document_id`` and ``stock`` parsed from its path.

    The driver lists only the shard directories. Each task lists and reads its own shard's files.
    """
    folder = Folder(spark, root)
    shards = [name for name in folder.children(".") if name.startswith("shard=")]
    shard_indices = spark.range(0, len(shards), numPartitions=max(len(shards), 1))
    read_shards = partial(_read_files, folder.uri, shards)
    files = shard_indices.mapInArrow(read_shards, "path STRING, content BINARY")
    return files.selectExpr(
        f"CAST(regexp_extract(path, r'{_FILE_PATTERN}', 2) AS BIGINT) AS document_id",
        f"url_decode(replace(regexp_extract(path, r'{_FILE_PATTERN}', 1), '/more=', '')) AS stock",
        "CAST(content AS STRING) AS body",
    )


def _resolve_filesystem(root_uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(root_uri.replace("s3a://", "s3://", 1))


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a temporary path and rename it, so task failures and retries are safe."""
    fs, root = _resolve_filesystem(root_uri)

    def write_file(row: dict) -> None:
        temp_path = f"{root}/{row['folder']}/.{uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(row["content"])
        fs.move(temp_path, f"{root}/{row['folder']}/{row['name']}")

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        for batch in batches:
            directories = (
                f"{root}/{name}" for name in batch["folder"].unique().to_pylist()
            )
            list(pool.map(fs.create_dir, directories))
            yield pa.record_batch(
                {"files": [len(list(pool.map(write_file, batch.to_pylist())))]}
            )


def _read_files(
    root_uri: str, shards: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(root_uri)

    def read_file(path: str) -> bytes:
        with fs.open_input_file(path) as stream:
            return stream.read()

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            file_infos = fs.get_file_info(
                FileSelector(f"{root}/{shards[index]}", recursive=True)
            )
            json_paths = (
                info.path
                for info in file_infos
                if info.is_file and info.extension == "json"
            )
            for paths in batched(json_paths, _FILES_PER_BATCH):
                yield pa.record_batch(
                    {"path": paths, "content": list(pool.map(read_file, paths))}
                )
