"""Jobs that ingest landed quote documents into the raw table of daily bars."""

import logging
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.sql import aliased_columns
from quotemill.operators import quotes
from quotemill.operators.budget import (
    ENTRIES_PER_DOCUMENT,
    get_first_entries,
    select_overflow_entries,
    limit_to_shared_budget,
)
from quotemill.operators.calendar import compute_feed_delays
from quotemill.plans import defaults, tables
from quotemill.plans.inputs import (
    get_latest_run_id,
    read_documents,
    read_latest_documents,
)
from quotemill.session import unless_set
from quotemill.sources.inputs import BAR_COLUMNS, read_input
from quotemill.sources.landing import land_documents, read_landed_documents
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import QUARANTINE, Warehouse

log = logging.getLogger(__name__)

REJECT_COLUMNS = (
    "document_id",
    "run_id",
    "feed_id",
    "stock",
    "entry_no",
    "entry_key",
    "fault",
)

# Spark's default batch of 4,096 rows would put tens to hundreds of MB of bodies in one array.
READ_BATCH_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
_DOCUMENTS_PER_BATCH = 128

_LOAD_LOG_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "unreadable_documents": pa.int64(),
        "batch_entries": pa.int64(),
        "invalid_entries": pa.int64(),
        "status": pa.string(),
        "published_run_id": pa.int64(),
        "published_rows": pa.int64(),
        "error": pa.string(),
    }
)


def load_documents(
    warehouse: Warehouse, documents: DataFrame, share: int = ENTRIES_PER_DOCUMENT
) -> DataFrame:
    """Overwrite the raw table with valid bars, and store rejected rows with their reject reason.

    Entries within the per-document quota (``share``) are written directly to their target table.
    Only overflow entries are staged until all document sizes are known, along with each document's
    first entry, which carries its size. This avoids rescanning loaded bars to apply the row budget.
    """
    with unless_set(documents.sparkSession, READ_BATCH_SETTING, _DOCUMENTS_PER_BATCH):
        warehouse.distribute(
            _prepare_entries_for_write(quotes.read_entries(documents), share),
            f"""CASE WHEN NOT is_due THEN '{QUARANTINE}' WHEN fault IS NULL THEN '{tables.RAW}'
                ELSE '{tables.REJECTED_QUOTES}' END""",
            {tables.REJECTED_QUOTES: REJECT_COLUMNS, tables.RAW: BAR_COLUMNS},
            then=lambda df: _release_pending_entries(df.filter("NOT is_due"), share),
        )
    return warehouse.read(tables.RAW)


def stage_batches_by_run(
    documents: DataFrame, share: int = ENTRIES_PER_DOCUMENT
) -> DataFrame:
    """Stage the entries within the row budget, partitioned by run to allow partition pruning."""
    batches_df = limit_to_shared_budget(
        materialize(quotes.read_entries(documents)), share
    )
    return materialize(batches_df, split_by="run_id")


def load_runs_atomically(
    warehouse: Warehouse, documents: DataFrame, share: int = ENTRIES_PER_DOCUMENT
) -> DataFrame:
    """Load runs in order, committing only those with no validation errors, and write a load log.

    All runs are parsed and validated together; only publishing is sequential. Each log row includes
    the latest run committed so far by this call and its row count, read back from the table.
    """
    batches_df = stage_batches_by_run(documents, share)
    last_commit, log_records = {}, []
    for validation in _validate_batches(batches_df).orderBy("run_id").toLocalIterator():
        run_id = validation.run_id
        error = _format_validation_error(validation)
        if error:
            log.error("Run %s was rolled back: %s", run_id, error)
        else:
            bars_df = batches_df.filter(f"run_id = {run_id} AND entry_no IS NOT NULL")
            raw_df = warehouse.replace(tables.RAW, bars_df.select(*BAR_COLUMNS))
            last_commit = {"published_run_id": run_id, "published_rows": raw_df.count()}
        status = "ROLLED_BACK" if error else "COMMITTED"
        log_records.append(
            {**validation.asDict(), **last_commit, "status": status, "error": error}
        )
    load_log_df = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(log_records, _LOAD_LOG_SCHEMA)
    )
    return warehouse.replace(tables.LOAD_LOG, load_log_df.coalesce(1))


def ingest_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: int = ENTRIES_PER_DOCUMENT,
) -> DataFrame:
    """Overwrite the raw table with the latest run's bars, within the shared row budget.

    Unreadable documents and invalid entries don't fail the load; they are written to
    ``rejected_quotes`` with a reject reason. Invalid entries still count against the budget.
    """
    documents = read_latest_documents(spark, data_dir)
    return load_documents(Warehouse(spark, output_dir), documents, share)


def load_all_or_nothing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: int = ENTRIES_PER_DOCUMENT,
) -> DataFrame:
    """Load each run atomically; any validation error leaves the raw table unchanged.

    Returns one row per run with its error counts, its status and the load visible to readers
    afterwards. The ``load_log`` table also stores the error messages.
    """
    documents = read_input(spark, data_dir, "quote_documents")
    return load_runs_atomically(Warehouse(spark, output_dir), documents, share).drop(
        "error"
    )


def backfill_from_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill bars from all documents, keeping the latest valid entry per stock and date.

    No row budget applies. Invalid documents and entries are rejected and never override an older
    valid entry.
    """
    warehouse = Warehouse(spark, output_dir)
    entries = materialize(
        quotes.read_entries(read_input(spark, data_dir, "quote_documents"))
    )
    rejected_df = entries.filter("fault IS NOT NULL").select(*REJECT_COLUMNS)
    warehouse.replace(tables.REJECTED_BACKFILL, rejected_df)
    return warehouse.replace(tables.BACKFILL, quotes.get_latest_entries(entries))


def scan_quote_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the latest run as one file per document, and read back each file's size and checksum.

    The document id and symbol are parsed from the path alone, so the result verifies that the
    landed files are complete.
    """
    run_id = get_latest_run_id(spark, data_dir)
    landing_dir = f"{Warehouse(spark, output_dir).root}/landing/run-{run_id}"
    land_documents(read_documents(spark, data_dir, run_id), landing_dir)
    return read_landed_documents(spark, landing_dir).selectExpr(
        "document_id",
        "stock",
        "CAST(octet_length(body) AS BIGINT) AS body_bytes",
        "sha2(body, 256) AS body_sha256",
    )


def flatten_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten readable documents into one typed row per entry; invalid fields become null.

    ``entry_no`` is the entry's position in its document, which is used to apply the row budget.
    """
    entries = quotes.read_entries(read_input(spark, data_dir, "quote_documents"))
    return entries.filter("entry_no IS NOT NULL").select(
        "document_id", "entry_no", "entry_key", *BAR_COLUMNS
    )


def validate_quote_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all documents and quarantine those that can't be fully loaded, with their bodies.

    The status is the first that applies of ``EMPTY_BODY``, ``MALFORMED``, ``NO_SERIES``,
    ``EMPTY_SERIES``, ``BAD_ENTRIES`` and ``OK``.
    """
    documents = read_input(spark, data_dir, "quote_documents")
    validation_df = materialize(
        quotes.validate_documents(documents.select("document_id", "body"))
    )
    invalid_df = validation_df.filter("status NOT IN ('OK', 'EMPTY_SERIES')").select(
        "document_id", "status"
    )
    quarantine_df = documents.join(invalid_df, "document_id")
    Warehouse(spark, output_dir).replace(tables.QUARANTINED_DOCUMENTS, quarantine_df)
    return validation_df


def quote_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count JSON fields and value types per run to detect schema drift.

    ``known`` is false for fields that the loader doesn't use, including renamed fields.
    """
    return quotes.count_json_members(read_input(spark, data_dir, "quote_documents"))


def feed_freshness(
    spark: SparkSession, data_dir: str, *, today: date = defaults.REFRESH_DAY
) -> DataFrame:
    """Report each configured feed's last successful response and its lag in trading days.

    A successful response is a document with at least one valid entry. Feeds that have never
    returned one are still included.
    """
    documents = read_input(spark, data_dir, "quote_documents").drop("run_id", "stock")
    return compute_feed_delays(
        read_input(spark, data_dir, "quote_feeds"),
        materialize(quotes.validate_documents(documents)),
        read_input(spark, data_dir, "trading_days"),
        today,
    )


def _prepare_entries_for_write(entries: DataFrame, share: int) -> DataFrame:
    """Select bar columns, flag rows ready to write as ``is_due`` and null out unused lineage.

    Rejected rows keep all lineage columns, as does each document's first entry, which represents
    the document in the budget calculation. Other overflow entries keep only their position.
    """
    is_valid_non_first = "fault IS NULL AND entry_no > 1"
    is_direct_load = f"{is_valid_non_first} AND entry_no <= {share}"
    position_columns = ("document_id", "entry_no")
    detail_columns = ("run_id", "feed_id", "entry_count", "entry_key")
    return entries.selectExpr(
        *BAR_COLUMNS,
        "fault",
        f"coalesce(entry_no BETWEEN 2 AND {share}, fault IS NOT NULL) AS is_due",
        *(
            f"if({is_direct_load}, NULL, {column}) AS {column}"
            for column in position_columns
        ),
        *(
            f"if({is_valid_non_first}, NULL, {column}) AS {column}"
            for column in detail_columns
        ),
    )


def _release_pending_entries(pending_df: DataFrame, share: int) -> DataFrame:
    """Return the pending entries that fit within the row budget, with ``is_due`` set to true."""
    first_entries_df = materialize(get_first_entries(pending_df))
    within_quota_df = first_entries_df.filter(f"entry_no <= {share}")
    released_df = within_quota_df.unionByName(
        select_overflow_entries(pending_df, share, first_entries_df)
    )
    return released_df.withColumn("is_due", F.lit(True))


def _validate_batches(batches_df: DataFrame) -> DataFrame:
    return batches_df.groupBy("run_id").agg(
        *aliased_columns(
            unreadable_documents="count_if(entry_count IS NULL)",
            batch_entries="count(entry_no)",
            invalid_entries="count_if(entry_no IS NOT NULL AND fault IS NOT NULL)",
            first_faulty_document="min(document_id) FILTER (WHERE fault IS NOT NULL)",
        )
    )


def _format_validation_error(validation: Row) -> str | None:
    if validation.first_faulty_document is None:
        return None
    return (
        f"{validation.unreadable_documents} unreadable documents and {validation.invalid_entries} "
        f"invalid entries, starting with document {validation.first_faulty_document}"
    )
