"""Streaming reads from inbox folders of incoming Parquet files."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.files import Folder
from quotemill.sources.inputs import SCHEMAS, read_input
from quotemill.sources.warehouse import Warehouse

REPLAY_ROUNDS = 3
MAX_BATCH_BYTES = 256 * 2**30

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_inbox_stream(warehouse: Warehouse, inbox: str, table: str) -> DataFrame:
    """Read ``inbox`` recursively as a stream, using the declared schema of an input table."""
    return (
        warehouse.spark.readStream.schema(SCHEMAS[table])
        .options(recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES)
        .parquet(inbox)
    )


def drain(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    stateful: bool = False,
) -> None:
    """Call ``process_batch`` with each pending micro-batch of the named stream and its batch ID.

    An interrupted batch is retried with the same ID and rows, so ``process_batch`` must be
    idempotent. Filters and projections are pushed down to the scan only if applied to ``stream_df``.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    with _state_store_defaults(warehouse.spark) if stateful else nullcontext():
        query = writer.start(
            checkpointLocation=f"{warehouse.root}/progress/{stream_name}"
        )
    query.awaitTermination()


def replay_table(
    warehouse: Warehouse,
    data_dir: str,
    table: str,
    run_stream: Callable[[Warehouse, str], None],
    num_rounds: int = REPLAY_ROUNDS,
) -> None:
    """Replay an input table through a stream in rounds, restarting the stream for each round.

    Rows are assigned to rounds by hash, so they arrive out of order. A second replay into the same
    warehouse delivers only the rounds that the first did not.
    """
    input_df = read_input(warehouse.spark, data_dir, table)
    root = Folder(warehouse.spark, warehouse.root)
    staging_dir = f"outbox/{uuid4().hex}"
    inbox = f"inbox/{table}"
    bucketed_df = input_df.selectExpr("*", f"pmod(xxhash64(*), {num_rounds}) AS wave")
    bucketed_df.write.partitionBy("wave").parquet(f"{root.path}/{staging_dir}")
    root.create_folder(inbox)
    for round_id in range(num_rounds):
        staged_path = f"{staging_dir}/wave={round_id}"
        inbox_path = f"{inbox}/wave-{round_id}"
        if not root.exists(staged_path):
            # Deliver empty rounds too, so that output tables are created even for an empty input.
            input_df.limit(0).write.parquet(f"{root.path}/{staged_path}")
        if not root.exists(inbox_path):
            root.put_in_place(staged_path, inbox_path)
        run_stream(warehouse, f"{root.path}/{inbox}")


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to one off-heap RocksDB state store per core, unless already configured."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
