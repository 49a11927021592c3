from collections import Counter
from dataclasses import replace
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotemill.llm import jobs
from quotemill.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    compute_placement,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    write_corpus,
)
from tests.support import get_physical_plan, collect_rows, settings, to_pandas

NUM_KEYS = 40_000


def get_shard_assignments(spark, layout: list[Shard]) -> list[tuple]:
    placements_df = spark.range(NUM_KEYS).select(
        compute_placement(F.col("id"), layout).alias("place")
    )
    return list(to_pandas(placements_df.select("place.*")).itertuples(index=False))


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        Shard(0, 0, 0, 1),
        Shard(1, 0, 0, 3),
        Shard(2, 1, 0, 2),
        Shard(3, 0, 1, 4),
    ]
    counts = Counter(get_shard_assignments(spark, [*layout, Shard(4, 5, 6, 0)]))
    expected = {
        (shard.region, shard.rack, shard.shard): shard.weight / 10 for shard in layout
    }
    assert {
        placement: n / NUM_KEYS for placement, n in counts.items()
    } == pytest.approx(expected, abs=0.01)


def test_increasing_shard_weight_moves_keys_only_toward_that_shard(spark):
    layout = build_uniform_layout(8)
    before = get_shard_assignments(spark, layout)
    after = get_shard_assignments(spark, [replace(layout[0], weight=3), *layout[1:]])
    moves = {(old, new) for old, new in zip(before, after, strict=True) if old != new}
    assert moves
    for old, new in moves:
        level = next(level for level in range(3) if old[level] != new[level])
        assert new[: level + 1] == (0,) * (level + 1)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = (
        make_document_rows([*EDGE_CASE_TEXTS, *["same"] * 500])
        + [{"doc_id": 3, "text": "one"}, {}] * 5
    )
    docs_df = documents(spark, rows, "shard", "draw", "range", "document")
    sharded_df = assign_shards(docs_df, build_uniform_layout(5))
    sharded_pdf = to_pandas(sharded_df)
    assert len(sharded_pdf) == len(rows)
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )
    assert (sharded_pdf[["draw", "range", "document"]] == "mine").all(axis=None)
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "SinglePartition")
    )
    expected = collect_rows(sharded_df, "doc_id", "shard", "slot")
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        rerun_df = assign_shards(docs_df.repartition(7), build_uniform_layout(5))
        assert collect_rows(rerun_df, "doc_id", "shard", "slot") == expected


def test_output_files_contain_consecutive_slots(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, make_document_rows(["text"] * 200)), build_uniform_layout(3)
    )
    write_shards(sharded_df, str(tmp_path / "out"), slots_per_file=25)
    file_slots = [
        pq.read_table(path)["slot"].to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, file_slots)) == 200
    assert all(
        slots == list(range(slots[0], slots[0] + len(slots))) for slots in file_slots
    )


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, 0, 0, -1)], [Shard(0, 0, 0), Shard(0, 1, 0)]]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), layout)


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), build_uniform_layout(8)).collect() == []


def test_job_rebalances_proportional_share_only_to_new_shard(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *["text"] * 9000]
    sharded_pdf = to_pandas(
        jobs.shard_documents(
            spark, write_corpus(tmp_path, documents=make_document_rows(texts))
        )
    )
    sharded_pdf = sharded_pdf.sort_values("doc_id")
    contents = [(text or "").encode() for text in texts]
    assert list(sharded_pdf["size"]) == [len(content) + 1 for content in contents]
    assert list(sharded_pdf.text_crc32) == list(map(crc32, contents))
    moved_pdf = sharded_pdf[sharded_pdf.shard != sharded_pdf.grown_shard]
    assert set(moved_pdf.grown_shard) == {8}
    assert len(moved_pdf) == pytest.approx(1000, rel=0.1)
