"""Parse quote documents: JSON objects whose daily series maps dates to prices and volume."""

from pyspark.sql import DataFrame

from quotemill.functions import json_text
from quotemill.functions.sql import aliased_exprs, aliased_columns
from quotemill.operators.skew import repartition_small_scan
from quotemill.sources.inputs import BAR_COLUMNS, BAR_KEY, BAR_VALUES

# JSON member names in the feed: the series, and the source field for each bar column.
SERIES_MEMBER = "Time Series (Daily)"
ENTRY_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}

# Read fields as strings and cast them individually so an invalid field doesn't affect the others.
ENTRY_SCHEMA = (
    "STRUCT<" + ", ".join(f"`{name}`: STRING" for name in ENTRY_FIELDS.values()) + ">"
)
DOCUMENT_SCHEMA = f"STRUCT<`{SERIES_MEMBER}`: MAP<STRING, {ENTRY_SCHEMA}>>"

_QUOTED_NUMBERS_BODY = json_text.quote_bare_numbers("body")

# Accepted formats for each type; a plain cast would also accept "1e3", "NaN" or " 5".
_TYPE_PATTERNS = {
    "DOUBLE": r"-?\d+(?:\.\d+)?",
    "BIGINT": r"-?\d+",
    "DATE": r"(?!0000)\d{4}-\d\d-\d\d",
}


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add each document's ``entries`` in document order, or an error code in ``unreadable``.

    Each body is parsed once against ``DOCUMENT_SCHEMA``. Only the few mismatches are reparsed.
    """
    parsed_body = json_text.parse_with_envelope(
        _QUOTED_NUMBERS_BODY, DOCUMENT_SCHEMA, SERIES_MEMBER
    )
    series = f"coalesce({json_text.content('declared')}.`{SERIES_MEMBER}`, salvaged)"
    parse_error = r"""
        CASE
            WHEN series IS NOT NULL THEN NULL
            WHEN fits OR well_formed THEN 'NO_SERIES'
            WHEN body RLIKE r'[^ \t\r\n]' THEN 'MALFORMED'
            ELSE 'EMPTY_BODY'
        END"""
    entries = json_text.deduplicate_members("series")
    result = f"struct({parse_error} AS unreadable, {entries} AS entries)"
    return (
        repartition_small_scan(documents, "document_id")
        .selectExpr("*", f"{parsed_body} AS declared")
        .selectExpr("*", f"{json_text.is_valid_envelope('declared')} AS fits")
        .transform(_parse_mismatched_documents)
        .selectExpr("*", f"{series} AS series")
        # The generator blocks predicate pushdown, so downstream filters don't repeat the parsing.
        .selectExpr(*documents.columns, f"inline_outer(array({result}))")
    )


def explode_entries(parsed: DataFrame) -> DataFrame:
    """Return one typed row per entry, or one with a null ``entry_no`` if a document has no entries.

    ``fault`` holds the document's parse error or identifies the entry's first invalid field.
    ``entry_count`` is the size of the document's series, or null if the document is unreadable.
    """
    passthrough_columns = [
        column for column in parsed.columns if column not in ("body", "entries")
    ]
    cast_exprs = {
        column: _strict_cast_sql(
            f"entry.value.`{name}`", "BIGINT" if column == "volume" else "DOUBLE"
        )
        for column, name in ENTRY_FIELDS.items()
    }
    error_cases = " ".join(
        f"WHEN {column} IS NULL THEN 'INVALID_{column.upper()}'"
        for column in ("date", *BAR_VALUES)
    )
    return (
        parsed.selectExpr("*", "array_size(entries) AS entry_count")
        .selectExpr(
            *passthrough_columns,
            "entry_count",
            "posexplode_outer(entries) AS (place, entry)",
        )
        .selectExpr(
            *passthrough_columns,
            "entry_count",
            "place + 1 AS entry_no",
            "entry.key AS entry_key",
            *aliased_exprs(cast_exprs),
            f"CAST({_strict_cast_sql('entry.key', 'DATE')} AS TIMESTAMP_NTZ) AS date",
        )
        .selectExpr(
            "*",
            f"CASE WHEN entry_no IS NULL THEN unreadable {error_cases} END AS fault",
        )
        .drop("unreadable")
    )


def read_entries(documents: DataFrame) -> DataFrame:
    """Parse documents and flatten them with ``explode_entries``."""
    return explode_entries(parse_documents(documents))


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return one row per document with its ``status``, entry counts and latest valid date."""
    metadata_columns = [column for column in documents.columns if column != "body"]
    status = """
        CASE
            WHEN unreadable IS NOT NULL THEN unreadable
            WHEN entries = 0 THEN 'EMPTY_SERIES'
            WHEN invalid_entries > 0 THEN 'BAD_ENTRIES'
            ELSE 'OK'
        END"""
    return (
        read_entries(documents)
        .selectExpr("*", "if(entry_no IS NULL, fault, NULL) AS unreadable")
        .groupBy(*metadata_columns, "unreadable")
        .agg(
            *aliased_columns(
                entries="CAST(max(entry_count) AS BIGINT)",
                invalid_entries="if(unreadable IS NULL, count(fault), NULL)",
                newest_date="max(date) FILTER (WHERE fault IS NULL)",
            )
        )
        .selectExpr(
            *metadata_columns,
            f"{status} AS status",
            "entries",
            "invalid_entries",
            "newest_date",
        )
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the last fetched valid entry per stock and date; ``reports`` counts the valid entries."""
    entry_struct = f"struct(fetched_at, document_id, {', '.join(BAR_VALUES)})"
    return (
        entries.filter("entry_no IS NOT NULL AND fault IS NULL")
        .groupBy(*BAR_KEY)
        .agg(*aliased_columns(latest=f"max({entry_struct})", reports="count(*)"))
        .select(*BAR_KEY, "latest.*", "reports")
        .select(*BAR_COLUMNS, "document_id", "reports")
    )


def count_json_members(documents: DataFrame) -> DataFrame:
    """Count occurrences of each member name and value type in documents and entries, per run."""
    members = json_text.parse_with_envelope(
        json_text.mark_strings("body"), "MAP<STRING, STRING>"
    )
    series = json_text.parse_object(json_text.get_last_value("top", SERIES_MEMBER))
    entries = (
        f"transform({json_text.deduplicate_members('series')}, "
        f"entry -> {json_text.parse_object('entry.value')})"
    )
    objects = f"concat(array(top), coalesce({entries}, array()))"
    is_known_member = (
        f"if(scope = 'DOCUMENT', member_name = '{SERIES_MEMBER}', "
        f"member_name IN {tuple(ENTRY_FIELDS.values())})"
    )
    id_columns = ("run_id", "document_id")
    member_columns = ("scope", "member_name", "value_type")
    return (
        repartition_small_scan(documents, "document_id")
        .selectExpr(*id_columns, f"{members} AS envelope")
        .selectExpr(*id_columns, f"{json_text.content('envelope')} AS top")
        .selectExpr("*", f"{series} AS series")
        .selectExpr(*id_columns, f"posexplode_outer({objects}) AS (place, object)")
        .selectExpr(
            *id_columns,
            "place",
            f"inline_outer({json_text.deduplicate_members('object')})",
        )
        .filter("key IS NOT NULL")
        .selectExpr(
            *id_columns,
            "if(place = 0, 'DOCUMENT', 'ENTRY') AS scope",
            "key AS member_name",
            f"{json_text.value_type('value')} AS value_type",
        )
        .groupBy(*id_columns, *member_columns)
        .count()
        .groupBy("run_id", *member_columns)
        .agg(*aliased_columns(occurrences="sum(count)", documents="count(*)"))
        .selectExpr("*", f"{is_known_member} AS known")
    )


def _parse_mismatched_documents(documents: DataFrame) -> DataFrame:
    """Reparse bodies that don't match the schema as strings, one nesting level at a time.

    Adds ``well_formed`` (whether the body is valid JSON) and a ``salvaged`` series in which
    entries of the wrong type are null and valid entries are preserved.
    """
    untyped = json_text.parse_with_envelope(
        json_text.mark_strings(_QUOTED_NUMBERS_BODY), "STRING"
    )
    entry = json_text.parse_object(json_text.unmark_members("entry"), ENTRY_SCHEMA)
    recovered_series = f"transform_values({json_text.parse_object('series_text')}, (day, entry) -> {entry})"
    return (
        documents.selectExpr("*", f"if(fits, NULL, {untyped}) AS untyped")
        .selectExpr(
            "*", f"{json_text.parse_object(json_text.content('untyped'))} AS members"
        )
        .selectExpr(
            "*", f"{json_text.get_last_value('members', SERIES_MEMBER)} AS series_text"
        )
        .selectExpr(
            *documents.columns,
            f"{json_text.is_valid_envelope('untyped')} AS well_formed",
            f"{recovered_series} AS salvaged",
        )
    )


def _strict_cast_sql(expr: str, sql_type: str) -> str:
    return rf"if({expr} RLIKE r'\A{_TYPE_PATTERNS[sql_type]}\z', try_cast({expr} AS {sql_type}), NULL)"
