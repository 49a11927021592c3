"""Similarity search for correlated stocks over ``profiles.build_return_profiles`` vectors.

Both searches compare stocks in bounded-size tiles, with one matrix product per tile, and emit only
matches that meet the threshold. At any input size, they differ in how they build the tiles:

- ``find_correlated_pairs`` uses locality-sensitive hashing (LSH) with random hyperplanes (Charikar,
  "Similarity Estimation Techniques from Rounding Algorithms", 2002), and may miss a pair.
- ``find_correlated_groups`` is exact. It prunes only candidates that are provably too far apart.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quotemill.functions.sql import double_literal, aliased_columns
from quotemill.operators.components import find_connected_components
from quotemill.operators.ordered import running_totals
from quotemill.operators.profiles import compute_principal_components, to_profile_matrix
from quotemill.operators.skew import get_shuffle_partitions
from quotemill.sources.scratch import materialize

MIN_CORRELATION = 0.9
TILE_SIZE = 2048
NUM_HYPERPLANES = 10

_BOUNDED_AXES = 12
_ROUNDING_TOLERANCE = 1e-9


def count_required_hash_tables(
    threshold: float, miss_chance: float, planes: int
) -> int:
    """Return the hash table count that caps the miss rate at ``miss_chance`` at the threshold."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** planes
    return (
        math.ceil(math.log(miss_chance) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


def find_correlated_pairs(
    profiles: DataFrame,
    threshold: float = MIN_CORRELATION,
    miss_chance: float = 0.001,
    planes: int = NUM_HYPERPLANES,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Find stock pairs that meet ``threshold`` and return them with their exact ``correlation``.

    The false negative probability is at most ``miss_chance`` at the threshold and lower above it.
    Whether a pair is missed depends only on its two profiles. Each extra hyperplane halves the
    comparisons per table and requires a sixth more tables. A pair is emitted only by the first
    table that finds it.
    """
    num_tables = count_required_hash_tables(threshold, miss_chance, planes)
    buckets_udf = F.arrow_udf(
        lambda column: _compute_lsh_buckets(column, planes, num_tables), "ARRAY<BIGINT>"
    )
    hashed = materialize(profiles.withColumn("buckets", buckets_udf("profile")))
    bucketed = hashed.selectExpr("*", "posexplode(buckets) AS (table_no, bucket)")
    bucket_sizes = bucketed.groupBy("bucket").count().filter("count > 1")
    bucket_sizes = materialize(
        bucket_sizes.selectExpr("bucket", f"ceil(count / {tile_side}) AS slices")
    )
    candidates = (
        bucketed.join(bucket_sizes, "bucket")
        .selectExpr("*", "pmod(xxhash64(stock), slices) AS slice")
        .selectExpr("*", "explode(sequence(0, slices - 1)) AS partner")
    )
    return _group_into_tiles(candidates, "bucket").applyInArrow(
        lambda tile: _find_tile_pairs(tile, threshold),
        "stock_a STRING, stock_b STRING, correlation DOUBLE",
    )


def find_correlated_groups(
    profiles: DataFrame, threshold: float = MIN_CORRELATION, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Label each stock with the smallest symbol and size of its component in the correlation graph.

    No edge is missed. Identical profiles are deduplicated before the search, and each tile emits at
    most one edge per stock instead of all its pairs.
    """
    profiles = materialize(profiles)
    distinct_profiles = materialize(
        profiles.groupBy("profile").agg(
            *aliased_columns(stock="min(stock)", copies="count(*)")
        )
    )
    duplicate_profiles = distinct_profiles.filter("copies > 1").withColumnRenamed(
        "stock", "peer"
    )
    same_profile_edges = profiles.join(duplicate_profiles, "profile").select(
        "stock", "peer"
    )
    candidates = assign_candidate_slices(
        distinct_profiles.drop("copies"), threshold, tile_side
    )
    edges = _group_into_tiles(candidates).applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold), "stock STRING, peer STRING"
    )
    roots = find_connected_components(edges.unionByName(same_profile_edges))
    members = profiles.join(
        roots.withColumnRenamed("node", "stock"), "stock", "left"
    ).selectExpr("stock", "coalesce(root, stock) AS group_stock")
    group_sizes = roots.groupBy(*aliased_columns(group_stock="root")).agg(
        *aliased_columns(group_size="count(*) + 1")
    )
    return members.join(materialize(group_sizes), "group_stock", "left").selectExpr(
        "stock", "group_stock", "coalesce(group_size, 1) AS group_size"
    )


def assign_candidate_slices(
    profiles: DataFrame, threshold: float, tile_side: int
) -> DataFrame:
    """Assign each profile a ``slice``, with one row per ``partner`` slice that may contain a match.

    Slices are ranges of a Z-order curve over the principal components, so each has a small bounding
    box. A correlation of ``c`` is a squared distance of ``2 - 2c``, and the distance to a box is a
    lower bound on the distance to any stock in it. Little is pruned for weakly correlated stocks.
    """
    axes = [axis for _, axis in compute_principal_components(profiles)[:_BOUNDED_AXES]]
    if not axes:
        return profiles.selectExpr("*", "0 AS slice", "0 AS partner")
    project_udf = F.arrow_udf(
        lambda column: _project_to_z_order(column, axes),
        "point ARRAY<DOUBLE>, cell BIGINT",
    )
    projected = profiles.withColumn("at", project_udf("profile"))
    projected = materialize(projected.select("stock", "profile", "at.*"))
    numbered = running_totals(
        projected.selectExpr("*", "0 AS whole"),
        ["whole"],
        ["cell", "stock"],
        {"place": ("sum", "1")},
    )
    sliced = numbered.withColumn("slice", F.expr(f"(place - 1) DIV {tile_side}"))
    sliced = materialize(sliced.select("stock", "profile", "point", "slice"))

    dims = range(len(axes))
    low, high = (
        ", ".join(f"{agg}(point[{dim}])" for dim in dims) for agg in ("min", "max")
    )
    bounds = {"low": f"array({low})", "high": f"array({high})"}
    bounding_boxes = sliced.groupBy(*aliased_columns(partner="slice")).agg(
        *aliased_columns(**bounds)
    )
    distance_template = (
        "pow(greatest(low[{0}] - point[{0}], point[{0}] - high[{0}], 0), 2)"
    )
    squared_distance = " + ".join(map(distance_template.format, dims))
    last_slice = (sliced.count() - 1) // tile_side
    candidates = (
        sliced.selectExpr(
            "stock", "point", f"explode(sequence(0, {last_slice}L)) AS partner"
        )
        .join(materialize(bounding_boxes), "partner")
        .filter(
            f"{squared_distance} <= {double_literal(2 - 2 * threshold + _ROUNDING_TOLERANCE)}"
        )
    )
    return sliced.drop("point").join(candidates.select("stock", "partner"), "stock")


def _project_to_z_order(profiles: pa.Array, axes: list[np.ndarray]) -> pa.Array:
    """Project each profile onto the axes and compute its Z-order key, using five bits per axis."""
    points = to_profile_matrix(profiles) @ np.transpose(axes)
    quantised = np.clip((points + 1) * 16, 0, 31).astype(np.int64)
    z_keys = np.zeros(len(points), np.int64)
    for bit in range(4, -1, -1):
        for axis_values in quantised.T:
            z_keys = 2 * z_keys + (axis_values >> bit & 1)
    return pa.StructArray.from_arrays(
        [pa.array(list(points)), z_keys], ["point", "cell"]
    )


def _group_into_tiles(candidates: DataFrame, *extra_keys: str) -> GroupedData:
    """Group the candidates into one tile per unordered pair of slices within ``extra_keys``."""
    keys = (*extra_keys, "row_slice", "column_slice")
    tiled = candidates.selectExpr(
        "*",
        "least(slice, partner) AS row_slice",
        "greatest(slice, partner) AS column_slice",
        "slice <= partner AS in_rows",
        "slice >= partner AS in_columns",
    )
    return tiled.repartition(
        get_shuffle_partitions(candidates.sparkSession), *keys
    ).groupBy(*keys)


def _compute_lsh_buckets(profiles: pa.Array, planes: int, num_tables: int) -> pa.Array:
    """Compute a bucket id per profile and table: the table index, then a sign bit per hyperplane."""
    vectors = to_profile_matrix(profiles)
    buckets = np.tile(np.arange(num_tables), (len(vectors), 1))
    for plane in np.random.default_rng(0).normal(
        size=(planes, vectors.shape[1], num_tables)
    ):
        buckets = 2 * buckets + (vectors @ plane > 0)
    return pa.array(list(buckets), pa.list_(pa.int64()))


def _correlate_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the correlation matrix and the indices of its rows and columns within the tile."""
    vectors = to_profile_matrix(tile["profile"])
    rows, columns = (
        np.flatnonzero(tile[flag].to_numpy()) for flag in ("in_rows", "in_columns")
    )
    return vectors[rows] @ vectors[columns].T, rows, columns


def _find_tile_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("stock")
    matrix, rows, columns = _correlate_tile(tile)
    is_match = matrix >= threshold
    if np.array_equal(rows, columns):
        is_match = np.triu(is_match, 1)
    if is_match.any():
        for prior_buckets in to_profile_matrix(tile["buckets"]).T[
            : tile["table_no"][0].as_py()
        ]:
            is_match &= prior_buckets[rows, None] != prior_buckets[columns]
    row, column = np.nonzero(is_match)
    return pa.table(
        {
            "stock_a": tile["stock"].take(np.minimum(rows[row], columns[column])),
            "stock_b": tile["stock"].take(np.maximum(rows[row], columns[column])),
            "correlation": np.minimum(matrix[row, column], 1),
        }
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Link each stock to the smallest symbol in its connected component within the tile.

    Each union-find pass follows just one cross-component edge per stock, so the full pair list is
    never built, even for a fully connected tile.
    """
    tile = tile.sort_by("stock")
    matrix, rows, columns = _correlate_tile(tile)
    cross_edges = matrix >= threshold
    roots = np.arange(len(tile))
    while (cross_edges := cross_edges & (roots[rows, None] != roots[columns])).any():
        for adjacency, src, dst in (
            (cross_edges, rows, columns),
            (cross_edges.T, columns, rows),
        ):
            has_edge = adjacency.any(axis=1)
            _union_roots(roots, src[has_edge], dst[adjacency[has_edge].argmax(axis=1)])
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    stocks = tile["stock"]
    return pa.table(
        {"stock": stocks.take(non_roots), "peer": stocks.take(roots[non_roots])}
    )


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Attach each edge's higher root to a lower one, then apply path compression in place."""
    edge_roots = roots[src], roots[dst]
    np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
    while (roots != roots[roots]).any():
        roots[:] = roots[roots]
