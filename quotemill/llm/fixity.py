"""Audit replicas of WARC archives with Merkle trees.

A leaf hashes, in order, the records that start in one offset range. Each level above hashes
``fanout`` adjacent ranges, up to one root per archive. Replicas are compared at the roots, and
then only below mismatched nodes, so an intact archive costs one row per replica.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.sql import union_by_name
from quotemill.llm.tables import store
from quotemill.llm.warc import index_records

_NODE_KEY = ["archive", "node"]


@dataclass(frozen=True)
class MerkleAuditor:
    """Compares replicas using leaves of ``leaf_bytes``. Tree shape never affects the findings."""

    leaf_bytes: int = 1 << 16
    fanout: int = 16

    def __post_init__(self):
        if self.leaf_bytes < 1 or self.fanout < 2:
            raise ValueError(
                f"Needs a positive leaf size and a fanout of 2 or more: {self}"
            )

    def locate_damage(self, replicas: Mapping[str, DataFrame]) -> DataFrame:
        """Return the records that differ from the majority. Intact replicas produce no rows.

        Each replica has ``archive`` and ``content`` columns, as from ``read_archives``. An output
        row has the ``replica``, ``archive``, the record's ``offset``, ``length`` and
        ``target_uri``, the ``expected_sha256`` and ``found_sha256``, and a ``finding``:
        - ``corrupt``: the record's bytes differ from the majority version;
        - ``missing``: the replica has no record at this offset, e.g. a truncated or absent archive;
        - ``unexpected``: only a minority of replicas has a record at this offset;
        - ``disputed``: no version has a majority, as always with two replicas; all are listed.

        Inserted or deleted bytes shift all later records, which are then missing at one offset
        and unexpected at another. Null or empty content counts as an absent archive, rows with
        a null archive name are ignored, and duplicate rows count once.
        """
        replica_dfs = (
            archives.select(F.lit(name).alias("replica"), "archive", "content")
            for name, archives in replicas.items()
        )
        records = store(
            index_records(union_by_name(replica_dfs).dropna(subset="archive"))
        )
        suspects = None
        for level in reversed(self.levels(records)):
            if suspects is not None:
                level = _select_suspect_children(
                    suspects, level, _range("node", self.fanout)
                )
            suspects = store(_find_mismatched_nodes(level, len(replicas)))
        return _compare_replica_records(
            _select_suspect_children(
                suspects, records, _range("offset", self.leaf_bytes)
            ),
            [*replicas],
        )

    def levels(self, records: DataFrame) -> list[DataFrame]:
        """Materialize the tree levels, leaves first, as ``replica, archive, node, digest``."""
        max_node = (records.agg(F.max("offset")).first()[0] or 0) // self.leaf_bytes
        levels = [_hash_parent_nodes(records, "offset", self.leaf_bytes)]
        while max_node:
            levels.append(_hash_parent_nodes(levels[-1], "node", self.fanout))
            max_node //= self.fanout
        return levels


def _range(position_col: str, width: int) -> Column:
    return F.expr(f"{position_col} DIV {width}")


def _hash_parent_nodes(children: DataFrame, position_col: str, width: int) -> DataFrame:
    """Compute each parent's digest from its children's positions and digests, in order."""
    entry = F.concat(F.lpad(F.hex(position_col), 16, "0"), F.hex("digest"))
    by_parent = children.groupBy(
        "replica", "archive", _range(position_col, width).alias("node")
    )
    sorted_entries = F.array_join(F.sort_array(F.collect_set(entry)), "")
    return store(
        by_parent.agg(F.unhex(F.sha2(F.unhex(sorted_entries), 256)).alias("digest"))
    )


def _find_mismatched_nodes(nodes: DataFrame, n_replicas: int) -> DataFrame:
    all_match = (F.count("*") == n_replicas) & (F.min("digest") == F.max("digest"))
    return (
        nodes.groupBy(_NODE_KEY)
        .agg(all_match.alias("agreed"))
        .filter("NOT agreed")
        .select(_NODE_KEY)
    )


def _select_suspect_children(
    suspects: DataFrame, children: DataFrame, parent: Column
) -> DataFrame:
    parent_keys = suspects.withColumnRenamed("node", "parent")
    return children.withColumn("parent", parent).join(
        parent_keys, ["archive", "parent"], "semi"
    )


def _compare_replica_records(records: DataFrame, replica_names: list[str]) -> DataFrame:
    """Compare replicas by majority vote at each offset. A missing record also counts as a vote."""
    version = F.min(F.struct("digest", "length", "target_uri")).alias("version")
    versions = records.groupBy("archive", "offset", "replica").agg(version)
    version_map = F.map_from_entries(
        F.collect_list(F.struct("replica", "version"))
    ).alias("held")
    votes = versions.groupBy("archive", "offset").agg(version_map)
    votes = votes.withColumn("replica", F.explode(F.lit(replica_names)))
    votes = votes.withColumn("found", F.try_element_at("held", "replica"))
    vote_count = F.count("*").over(Window.partitionBy("archive", "offset", "found"))
    votes = votes.withColumn("wins", 2 * vote_count > len(replica_names))
    offset_window = Window.partitionBy("archive", "offset")
    majority_columns = {
        "decided": F.max("wins").over(offset_window),
        "expected": F.max(F.when(F.col("wins"), F.col("found"))).over(offset_window),
    }
    mismatches = votes.withColumns(majority_columns).filter("NOT wins")
    return mismatches.selectExpr(
        "replica",
        "archive",
        "offset",
        "coalesce(expected.length, found.length) AS length",
        "coalesce(expected.target_uri, found.target_uri) AS target_uri",
        "lower(hex(expected.digest)) AS expected_sha256",
        "lower(hex(found.digest)) AS found_sha256",
        """CASE WHEN NOT decided THEN 'disputed' WHEN found IS NULL THEN 'missing'
                WHEN expected IS NULL THEN 'unexpected' ELSE 'corrupt' END AS finding""",
    )
