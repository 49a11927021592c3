"""Assign documents to shards by weighted rendezvous hashing over regions, racks and shards.

At each level of the tree, the document id and each child's id are hashed to an exponential variate
whose rate is the child's weight, and the lowest value wins (Weil et al., "CRUSH", 2006). A child's
score is independent of its siblings, so changing weights never moves a document between two
unchanged siblings or within an unchanged subtree. Implemented entirely in Spark SQL.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.tables import evaluated_once, unwrap_rows, wrap_row
from quotemill.operators.skew import get_shuffle_partitions

TOPOLOGY_LEVELS = ("region", "rack", "shard")

# Limits the broadcast offsets table to this many rows, or one per shard if that is larger.
_MAX_RANGES = 1 << 20


@dataclass(frozen=True)
class Shard:
    """A shard's id and location. A rack or region's weight is the sum of its shard weights."""

    shard: int
    rack: int
    region: int
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions sequentially.

    Adding a shard in a new region moves documents only to that shard. Adding one to an existing
    region moves documents into that region, and some of them go to its other shards.
    """
    return [
        Shard(
            shard_id,
            shard_id // shards_per_rack,
            shard_id // (shards_per_rack * racks_per_region),
        )
        for shard_id in range(num_shards)
    ]


def compute_placement(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the ``region``, ``rack`` and ``shard`` for a key. Zero-weight shards are excluded."""
    weights = [shard.weight for shard in layout]
    if len({shard.shard for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must differ.")
    if not any(weights) or min(weights) < 0:
        raise ValueError("Weights must not be negative, and one must be positive.")

    def descend(siblings: Column, path: list[Column]) -> Column:
        level = TOPOLOGY_LEVELS[len(path)]

        def score_node(node: Column, index: Column) -> Column:
            bits = F.shiftrightunsigned(
                F.xxhash64(F.lit(f"{level} {seed}"), key, node["id"]), 12
            )
            return F.struct(
                -F.ln((bits + 0.5) / 2.0**52) / node["weight"], index.alias("place")
            )

        def extend_path(node: Column) -> Column:
            node_path = [*path, node["id"].alias(level)]
            return (
                F.struct(*node_path)
                if level == TOPOLOGY_LEVELS[-1]
                else descend(node["children"], node_path)
            )

        selected_node = siblings[
            F.array_min(F.transform(siblings, score_node))["place"]
        ]
        return evaluated_once(selected_node, extend_path)

    schema = "ARRAY<STRUCT<id: INT, weight: DOUBLE>>"
    for _ in TOPOLOGY_LEVELS[1:]:
        schema = f"ARRAY<STRUCT<id: INT, weight: DOUBLE, children: {schema}>>"
    tree = _build_topology_tree(
        [shard for shard in layout if shard.weight], TOPOLOGY_LEVELS
    )
    return descend(F.from_json(F.lit(json.dumps(tree)), schema), [])


def assign_shards(
    documents: DataFrame, layout: Sequence[Shard], seed: int = 0
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, replacing any columns of the same name.

    Placement depends only on ``doc_id``, so rows with the same id, including null, share a shard.
    Slots number a shard's rows consecutively from 0 in a seeded random order; duplicate rows get
    separate slots. Ranges of that order are numbered in parallel to avoid sending a whole shard
    through one task.
    """
    target_ranges = min(8 * get_shuffle_partitions(documents.sparkSession), _MAX_RANGES)
    ranges_per_shard = max(1, target_ranges // len(layout)) if layout else 1
    key = F.col("doc_id").cast("long")
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(f"slot {seed}"), key), 24)
    assigned_df = documents.select(
        wrap_row(),
        compute_placement(key, layout, seed).alias("place"),
        sort_key.alias("draw"),
    )
    assigned_df = assigned_df.select(
        "*",
        "place.*",
        F.shiftright(F.col("draw") * ranges_per_shard, 40).alias("range"),
    )
    range_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("count")
    offsets = (
        assigned_df.groupBy("shard", "range").count().withColumn("offset", range_offset)
    )
    range_window = Window.partitionBy("shard", "range").orderBy(
        "draw", "document.doc_id"
    )
    numbered_df = assigned_df.withColumn("number", F.row_number().over(range_window))
    numbered_df = numbered_df.join(F.broadcast(offsets), ["shard", "range"])
    return unwrap_rows(
        numbered_df.withColumn("slot", F.expr("offset + number - 1")),
        [*TOPOLOGY_LEVELS, "slot"],
    )


def write_shards(
    assigned_df: DataFrame, output_dir: str, slots_per_file: int = 100_000
) -> None:
    """Write the result of ``assign_shards`` to a new directory, in files of consecutive slots."""
    file_index = F.floor(F.col("slot") / slots_per_file)
    sorted_df = assigned_df.repartition("shard", file_index).sortWithinPartitions(
        *TOPOLOGY_LEVELS, "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", slots_per_file).partitionBy(
        *TOPOLOGY_LEVELS
    ).parquet(output_dir)


def _build_topology_tree(shards: list[Shard], levels: Sequence[str]) -> list[dict]:
    nodes, get_node_id = [], attrgetter(levels[0])
    for node_id, members in groupby(sorted(shards, key=get_node_id), get_node_id):
        members = list(members)
        node = {"id": node_id, "weight": float(sum(shard.weight for shard in members))}
        nodes.append(
            node | {"children": _build_topology_tree(members, levels[1:])}
            if levels[1:]
            else node
        )
    return nodes
