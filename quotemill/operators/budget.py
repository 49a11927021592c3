"""Per-document entry quotas for a load. Limits apply in document order, not date order."""

from pyspark.sql import DataFrame

from quotemill.operators.ordered import running_totals

# Number of entries that each document adds to the load's budget.
ENTRIES_PER_DOCUMENT = 90


def limit_to_document_quota(
    entries: DataFrame, share: int = ENTRIES_PER_DOCUMENT
) -> DataFrame:
    """Keep each document's first ``share`` entries, plus the rows of documents with no entries."""
    return entries.filter(f"entry_no IS NULL OR entry_no <= {share}")


def limit_to_shared_budget(
    entries: DataFrame, share: int = ENTRIES_PER_DOCUMENT
) -> DataFrame:
    """Select the entries that each run loads, carrying unused quota over to the next document.

    Ordered by feed and document id, a run's i-th readable document may fill the batch up to
    ``share * i`` entries.
    """
    return limit_to_document_quota(entries, share).unionByName(
        select_overflow_entries(entries, share)
    )


def get_first_entries(entries: DataFrame) -> DataFrame:
    """Return one row per readable document: its first entry, or its placeholder row if empty."""
    return entries.filter("entry_no = 1 OR entry_count = 0")


def select_overflow_entries(
    entries: DataFrame,
    share: int = ENTRIES_PER_DOCUMENT,
    first_entries: DataFrame | None = None,
) -> DataFrame:
    """Select the over-quota entries that fit in the capacity left by earlier documents.

    Only these few rows need a join. ``entries`` is scanned several times, mostly for a few columns,
    or only once if the result of ``get_first_entries`` is passed as ``first_entries``.
    """
    capacities = _compute_available_capacity(
        get_first_entries(entries) if first_entries is None else first_entries, share
    )
    return (
        entries.filter(f"entry_no > {share}")
        .join(capacities.filter(f"room > {share}"), "document_id")
        .filter("entry_no <= room")
        .drop("room")
    )


def _compute_available_capacity(first_entries: DataFrame, share: int) -> DataFrame:
    """Compute the capacity (``room``) available to each readable document.

    Unused quota is a running sum floored at zero. That equals the plain running sum minus its
    running minimum, so documents don't have to be processed sequentially.
    """
    unused_quota = first_entries.selectExpr(
        "run_id", "feed_id", "document_id", f"{share} - entry_count AS spare"
    )
    aggregations = {"balance": ("sum", "spare"), "lowest": ("min", "balance - spare")}
    return running_totals(
        unused_quota, ["run_id"], ["feed_id", "document_id"], aggregations
    ).selectExpr("document_id", f"{share} + balance - spare - lowest AS room")
