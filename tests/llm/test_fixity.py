import gzip
import hashlib
import random
import re
from collections import Counter
from datetime import datetime

import pytest

from quotemill.llm import warc
from quotemill.llm.fixity import MerkleAuditor
from quotemill.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, make_df, collect_rows

FETCHED_AT = datetime(2024, 1, 2, 3, 4, 5)


def record(number: int, body: bytes = b"sound") -> bytes:
    """Build a small synthetic WARC record. All corruption in these tests is synthetic too."""
    header = b"WARC/1.0\r\nWARC-Target-URI: u%03d\r\nContent-Length: %d\r\n\r\n"
    return header % (number, len(body)) + body + b"\r\n\r\n"


RECORD_SIZE = len(record(0))


def archives(spark, **contents: bytes | None):
    rows = [{"archive": name, "content": content} for name, content in contents.items()]
    return make_df(spark, "archive STRING, content BINARY", rows)


def test_warc_round_trip_preserves_page_bytes(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        record(1).decode(),
        "y" * (17 << 20),
        *(f"<p>{n}</p>" for n in range(40)),
    ]
    pages = [
        {"page_id": n, "url": f"http://a.test/{n}", "html": b}
        for n, b in enumerate(bodies)
    ]
    pages += [
        pages[3],
        {"html": "nameless"},
        {"url": "http://a.test/\r\nFake: 1", "html": "."},
    ]
    pages_df = make_df(spark, SCHEMAS["pages"], pages).selectExpr(
        "*", "1 AS record", "2 AS archive"
    )
    warc.write_archives(pages_df, f"{tmp_path}/a b", FETCHED_AT, archive_bytes=6 << 20)

    payloads = []
    files = list(tmp_path.glob("a b/*/part-*"))
    for remaining in (gzip.decompress(path.read_bytes()) for path in files):
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert header.startswith(b"WARC/1.1\r\n") and b"\nFake" not in header
            assert hashlib.sha256(remaining[:length]).hexdigest().encode() in header
            payloads.append(remaining[:length].decode())
            remaining = remaining[length + 4 :]
    assert len(files) == 3
    assert Counter(payloads) == Counter(page["html"] or "" for page in pages)

    first_replica_df = warc.read_archives(spark, f"{tmp_path}/a b")
    assert collect_rows(first_replica_df, "archive") == [
        (f"archive={i}",) for i in range(3)
    ]
    assert warc.index_records(first_replica_df).filter(
        "target_uri IS NOT NULL"
    ).count() == len(pages)
    warc.write_archives(
        pages_df.repartition(4), f"{tmp_path}/b", FETCHED_AT, archive_bytes=6 << 20
    )
    replicas = {
        "first": first_replica_df,
        "second": warc.read_archives(spark, f"{tmp_path}/b"),
    }
    assert MerkleAuditor().locate_damage(replicas).collect() == []


def test_indexing_resumes_after_corruption_and_covers_every_byte(spark):
    compressed = gzip.compress(record(2))
    uri_by_segment = {
        b"junk WARC/1.0\r\n\r\n": None,
        record(1, record(9)): "u001",
        compressed[:-6] + b"\0" + compressed[-5:]: None,
        compressed: "u002",
        record(3)[:-9]: None,
    }
    content = b"".join(uri_by_segment)
    archives_df = archives(spark, a=content, b=None, c=b"").selectExpr(
        "*", "'mine' AS digest"
    )
    expected = [
        (
            "a",
            content.index(segment),
            len(segment),
            hashlib.sha256(segment).digest(),
            target_uri,
        )
        for segment, target_uri in uri_by_segment.items()
    ]
    assert_rows_equal(warc.index_records(archives_df), expected)


@pytest.mark.parametrize(
    "audit", [MerkleAuditor(), MerkleAuditor(leaf_bytes=200, fanout=5)]
)
def test_audit_reports_only_corrupt_missing_and_unexpected_records(spark, audit):
    intact = b"".join(map(record, range(200)))
    corrupt_ids = random.Random(0).sample(range(190), 6)
    corrupted = b"".join(
        record(n, b"sounD" if n in corrupt_ids else b"sound") for n in range(200)
    )
    swapped = record(1) + record(0) + intact[2 * RECORD_SIZE :]
    intact_df = archives(spark, a=intact, b=intact, c=record(0), d=intact)
    replicas = {
        "first": intact_df.union(intact_df).union(
            intact_df.selectExpr("NULL", "content")
        ),
        "second": archives(
            spark, a=corrupted, b=intact + record(200), c=record(0), d=intact
        ),
        "third": archives(
            spark, a=intact[: -RECORD_SIZE - 9], b=swapped, c=None, d=intact
        ),
    }
    findings_df = audit.locate_damage(replicas)
    expected = [
        *(("second", "a", record_id, "corrupt") for record_id in corrupt_ids),
        ("second", "b", 200, "unexpected"),
        ("third", "a", 198, "corrupt"),
        ("third", "a", 199, "missing"),
        ("third", "b", 0, "corrupt"),
        ("third", "b", 1, "corrupt"),
        ("third", "c", 0, "missing"),
    ]
    assert_rows_equal(
        findings_df.select("replica", "archive", "offset", "target_uri", "finding"),
        [
            (replica, archive, n * RECORD_SIZE, f"u{n:03d}", finding)
            for replica, archive, n, finding in expected
        ],
    )


def test_modified_record_changes_one_merkle_node_per_level(spark):
    intact = b"".join(map(record, range(200)))
    archives_df = archives(spark, one=intact, other=intact.replace(b"u150", b"U150"))
    records_df = warc.index_records(
        archives_df.selectExpr("archive AS replica", "'a' AS archive", "content")
    )
    levels = MerkleAuditor(leaf_bytes=RECORD_SIZE * 4, fanout=8).levels(records_df)
    distinct_digest_counts = [
        len(set(collect_rows(level, "digest"))) for level in levels
    ]
    assert distinct_digest_counts == [50 + 1, 7 + 1, 1 + 1]


def test_mismatch_between_two_replicas_is_reported_as_disputed(spark):
    replicas = {
        "one": archives(spark, a=record(0)),
        "other": archives(spark, a=record(0, b"else")),
    }
    findings_df = MerkleAuditor().locate_damage(replicas)
    assert collect_rows(findings_df, "replica", "finding") == [
        ("one", "disputed"),
        ("other", "disputed"),
    ]


def test_handles_empty_input(spark, tmp_path):
    warc.write_archives(
        make_df(spark, SCHEMAS["pages"], []), f"{tmp_path}/a", FETCHED_AT
    )
    empty_df = warc.read_archives(spark, f"{tmp_path}/a")
    assert (
        MerkleAuditor().locate_damage({"one": empty_df, "other": empty_df}).collect()
        == []
    )
