from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from quotemill.sources.scratch import CHECKPOINT_SETTING, materialize, get_scratch_root
from quotemill.sources.warehouse import QUARANTINE, Warehouse, publish_view
from tests.support import assert_rows_equal


def collect_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_doubles_are_written_without_dictionary_encoding(spark, warehouse):
    df = (
        spark.range(999)
        .selectExpr("'A' AS stock", "double(id % 9) AS close")
        .coalesce(1)
    )
    (path,) = warehouse.replace("t", df).inputFiles()
    row_group = pq.read_metadata(path).row_group(0)
    assert (
        row_group.column(0).has_dictionary_page
        and not row_group.column(1).has_dictionary_page
    )


def test_failed_write_leaves_previous_version_readable(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    failing_df = spark.range(99).selectExpr(
        "if(id = 98, raise_error('midway'), id) AS id"
    )
    with pytest.raises(Exception, match="midway"):
        warehouse.replace("t", failing_df)
    assert collect_ids(Warehouse(spark, warehouse.root).read("t")) == [0, 1, 2]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    old_df = warehouse.replace("t", spark.range(2))
    new_df = warehouse.replace("t", old_df.selectExpr("id + 10 AS id"))
    assert (collect_ids(old_df), collect_ids(new_df)) == ([0, 1], [10, 11])
    (unused_folder,) = warehouse.unused_folders()
    assert all(unused_folder.rsplit("/", 1)[1] in path for path in old_df.inputFiles())


def test_audit_hook_receives_new_rows_and_can_reject_write(spark, warehouse):
    def require_non_empty(name, df):
        if df.isEmpty():
            raise ValueError(f"{name} would be empty")

    audited_warehouse = Warehouse(spark, warehouse.root, audit=require_non_empty)
    audited_warehouse.replace("t", spark.range(1))
    with pytest.raises(ValueError, match="t would be empty"):
        audited_warehouse.replace("t", spark.range(0))
    assert collect_ids(warehouse.read("t")) == [0]


def test_concurrent_write_conflict_raises(spark, warehouse):
    slow_writer = Warehouse(
        spark, warehouse.root, lambda name, _: warehouse.replace(name, spark.range(1))
    )
    with pytest.raises(FileExistsError):
        slow_writer.replace("t", spark.range(5))
    assert collect_ids(warehouse.read("t")) == [0]


def test_retried_append_is_idempotent(spark, warehouse):
    for label, start in [("first", 0), ("second", 5), ("second", 5)]:
        warehouse.append("t", spark.range(start, start + 2), label)
    assert collect_ids(warehouse.read("t")) == [0, 1, 5, 6]


def test_partition_overwrite_preserves_files_of_other_partitions(spark, warehouse):
    warehouse.replace("t", spark.range(30), part="id DIV 10")
    unaffected_files = warehouse.read("t", ["0"]).inputFiles()
    warehouse.replace_parts("t", spark.range(15, 16), "id DIV 10", ["1", "2"])
    assert collect_ids(warehouse.read("t")) == [*range(10), 15]
    assert set(unaffected_files) < set(warehouse.read("t").inputFiles())
    with pytest.raises(ValueError, match="not being replaced"):
        warehouse.replace_parts("t", spark.range(1), "id DIV 10", ["1"])


def test_distribute_routes_rows_and_truncates_tables_receiving_none(spark, warehouse):
    warehouse.replace("huge", spark.range(1))
    df = spark.range(3).selectExpr("id", "-id AS negated")
    columns_by_table = {"small": ["id"], "large": ["negated", "id"], "huge": ["id"]}
    warehouse.distribute(df, "if(id < 2, 'small', 'large')", columns_by_table)
    assert_rows_equal(warehouse.read("small"), [(0,), (1,)])
    assert_rows_equal(warehouse.read("large"), [(-2, 2)])
    assert_rows_equal(warehouse.read("huge"), [])
    with pytest.raises(ValueError, match="elsewhere"):
        warehouse.distribute(df, "'elsewhere'", columns_by_table)


def test_quarantined_rows_are_published_atomically_with_other_rows(spark, warehouse):
    def load(quarantine_expr: str) -> None:
        route_expr = f"if(id < 2, 't', '{QUARANTINE}')"
        warehouse.distribute(
            spark.range(5),
            route_expr,
            {"t": ["id"]},
            then=lambda df: df.selectExpr(quarantine_expr),
        )

    load("-sum(id) AS id")
    with pytest.raises(Exception, match="midway"):
        load("bigint(raise_error('midway')) AS id")
    assert collect_ids(warehouse.read("t")) == [-10, 0, 1]


def test_report_columns_are_returned_but_excluded_from_table(spark, warehouse):
    df = spark.range(1).selectExpr("id", "'new' AS how")
    written_df = warehouse.replace("t", df, report=["how"])
    assert_rows_equal(written_df, [(0, "new")])
    assert_rows_equal(warehouse.read("t"), [(0,)])


def test_reading_unknown_table_raises(warehouse):
    with pytest.raises(LookupError, match="no table t"):
        warehouse.read("t")


def test_new_reader_finds_latest_journal_record(spark, warehouse):
    for version in range(1, 12):
        warehouse.journal("j").add(version, {"n": version})
        assert Warehouse(spark, warehouse.root).journal("j").newest() == (
            version,
            {"n": version},
        )


def test_view_is_replaceable_and_lazily_evaluated(spark):
    publish_view("v", spark.range(1).selectExpr("raise_error('never read') AS id"))
    publish_view("v", spark.range(2))
    assert collect_ids(spark.sql("SELECT * FROM v")) == [0, 1]


def test_tables_can_be_queried_by_name(spark, warehouse):
    warehouse.replace("evens", spark.range(0, 9, 2))
    warehouse.replace("small", spark.range(3))
    warehouse.expose_tables()
    assert warehouse.table_names() == ["evens", "small"]
    assert collect_ids(spark.sql("SELECT id FROM evens JOIN small USING (id)")) == [
        0,
        2,
    ]


def test_materialize_writes_to_shared_scratch_root(spark):
    scratch_root = get_scratch_root(spark).removeprefix("file:")
    assert all(
        scratch_root in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir_without_local_fallback():
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    mock_spark = SimpleNamespace(
        sparkContext=mock_context, conf={CHECKPOINT_SETTING: "hdfs:///work/"}
    )
    assert get_scratch_root(mock_spark) == "hdfs:///work"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(SimpleNamespace(sparkContext=mock_context, conf={}))
