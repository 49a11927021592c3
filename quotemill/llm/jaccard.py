"""Exact Jaccard similarity join on word shingles, prefix-filtered under several global orderings.

Under any global ordering of shingles, two similar sets must share a shingle in their prefixes.
Candidates are generated from the first ordering, rarest first, and must pass the same filter under
the others before verification. Each other ordering permutes shingles of similar frequency.

Frequencies are counted over all documents. A document whose prefix shingles are all unique to it
has no match, so most of a corpus is pruned before any join. Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.tables import store
from quotemill.llm.tallies import BLOCK_BYTES, Blocks, Lookup, KeyCounts
from quotemill.llm.words import (
    Words,
    count_values,
    hash_ngrams,
    find_run_starts,
    splitmix64,
)
from quotemill.operators.components import find_connected_components
from quotemill.operators.skew import keep_first, salted_join

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "n_private": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "other_prefixes": pa.list_(pa.list_(pa.int64())),
        "shingles": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null text, or one without words, has an
    empty set and matches nothing. Rows with a null ``doc_id`` are ignored. Rows that share an id
    are treated as one document, matched through any of its texts. Other columns are ignored.

    ``orders``, ``tile_rows`` and ``block_bytes`` affect performance only, never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3
    tile_rows: int = 256
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.orders) < 1:
            raise ValueError(f"Needs a threshold in (0, 1] and positive counts: {self}")

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest connected id).

        To avoid all-pairs comparison in large near-duplicate clusters, each set is first compared
        with its most central candidate. Only pairs that remain unconnected are then checked.
        """
        members, sets = self._distinct_sets(documents)
        postings = self._postings(sets)
        initial_roots = _materialize_roots(
            self._verified(_select_best_candidates(postings), sets)
        )
        edges = self._verified(
            self._open_pairs(store(_attach_components(postings, initial_roots))), sets
        )
        roots = (
            initial_roots
            if edges.isEmpty()
            else _materialize_roots(edges.union(initial_roots))
        )
        component = F.coalesce("component", "doc_id").alias("component_id")
        return _attach_components(members, roots).select(
            "doc_id", "n_shingles", component
        )

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, and the mapping from documents to sets.

        The first table has ``one``, ``other`` and their ``similarity``. The second has each row's
        ``doc_id``, ``n_shingles`` and ``set_id``, the lowest id with the same set. The number of
        pairs is quadratic in a cluster of near duplicates, so prefer ``groups`` where it suffices.
        """
        members, sets = self._distinct_sets(documents)
        pairs = self._open_pairs(
            self._postings(sets).withColumn("component", F.col("set_id"))
        )
        members = members.withColumn("set_id", F.coalesce("set_id", "doc_id"))
        return self._similarities(pairs, sets), members

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one row per group, the one with the lowest id, preserving all columns."""
        duplicate_ids = store(
            self.groups(documents).where("doc_id != component_id").select("doc_id")
        )
        rows = documents.where("doc_id IS NOT NULL").select(
            "doc_id", F.struct("*").alias("row")
        )
        deduplicated = keep_first(
            rows.join(duplicate_ids, "doc_id", "anti"), ["doc_id"], "xxhash64(row.text)"
        )
        return deduplicated.select("row.*")

    @property
    def _ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at it."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def _distinct_sets(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's ``set_id`` (null if no match is possible) and each set's profile."""
        texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
            subset="doc_id"
        )
        blocks = Blocks.deal(texts, self.block_bytes)
        # Frequencies are counted by truncated hash. A count inflated by a collision still gives a
        # valid ordering, and the hash length keeps collisions to under 1% of shingles.
        shift = max(0, 59 - (blocks.count * self.block_bytes).bit_length())
        profiler = _ShingleProfiler(self.shingle_words, self._ratio, self.orders, shift)
        frequencies = blocks.answer_totals(blocks.tally(profiler.count), at_least=2)
        schema = from_arrow_schema(_PROFILE_SCHEMA).toDDL()
        profiles = store(blocks.apply(frequencies, profiler.describe, schema))
        sets = keep_first(profiles.where("digest IS NOT NULL"), ["digest"], "doc_id")
        sets = store(sets.withColumnRenamed("doc_id", "set_id"))
        doc_digests = profiles.selectExpr("doc_id", "size AS n_shingles", "digest")
        set_ids = sets.select("digest", "set_id")
        matched = salted_join(
            doc_digests.where("digest IS NOT NULL"), set_ids, ["digest"], "inner"
        )
        members = matched.unionByName(
            doc_digests.where("digest IS NULL"), allowMissingColumns=True
        )
        return store(members.drop("digest")), sets

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Build a posting for each prefix ``shingle`` that could be the first shared with a match.

        The whole overlap must fit in the suffix starting at that shingle (positional filtering),
        which bounds the size of a matching set by the row's ``reach``.
        """
        numerator, denominator = self._ratio.as_integer_ratio()
        max_size_expr = f"(size - n_private - place) * {numerator + denominator} DIV {numerator} - size AS reach"
        postings = sets.selectExpr("*", "posexplode(prefix) AS (place, shingle)")
        postings = postings.selectExpr("shingle", "set_id", "size", max_size_expr)
        bounds = postings.groupBy("shingle").agg(
            F.count("*").alias("sets"),
            F.min("size").alias("least"),
            F.max("reach").alias("most"),
        )
        candidates = salted_join(
            postings, store(bounds.where("sets > 1")), ["shingle"], "inner"
        )
        return store(
            candidates.where("reach >= least AND size <= most").select(postings.columns)
        )

    def _open_pairs(self, postings: DataFrame) -> DataFrame:
        """Generate the candidate pairs whose ``component`` differs.

        Every such pair has a set outside the shingle's largest component, so only those sets form
        the probe side. Postings of a frequent shingle are split into tiles to spread across tasks.
        """
        component_stats = (
            postings.groupBy("shingle", "component").count().groupBy("shingle")
        )
        component_stats = component_stats.agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.ceil(F.sum("count") / self.tile_rows).alias("tiles"),
            F.count("*").alias("components"),
        )
        candidates = salted_join(
            postings,
            store(component_stats.where("components > 1")),
            ["shingle"],
            "inner",
        )
        candidates = store(candidates)
        tiles = candidates.withColumn("tile", F.pmod(F.xxhash64("set_id"), "tiles"))
        probes = candidates.where("component != largest")
        probes = probes.withColumn("tile", F.expr("explode(sequence(0, tiles - 1))"))
        pairs = probes.alias("a").join(tiles.alias("b"), ["shingle", "tile"])
        pairs = pairs.where("a.component < b.component OR b.component = b.largest")
        pairs = pairs.where("a.size <= b.reach AND b.size <= a.reach")
        return _deduplicate_pairs(pairs, F.col("a.set_id"), F.col("b.set_id"))

    def _similarities(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Apply the remaining prefix filters, then return the pairs that meet the threshold."""
        overlaps = F.zip_with(
            "one_other_prefixes", "other_other_prefixes", F.arrays_overlap
        )
        filtered = _join_pair_sets(store(pairs), sets, "other_prefixes")
        filtered = filtered.where(~F.array_contains(overlaps, False)).select(
            "one", "other"
        )
        intersection_size = F.size(
            F.array_intersect("one_shingles", "other_shingles")
        ).cast("long")
        compared = _join_pair_sets(store(filtered), sets, "size", "shingles")
        compared = compared.withColumn("common", intersection_size)
        union_size = F.col("one_size") + F.col("other_size") - F.col("common")
        numerator, denominator = self._ratio.as_integer_ratio()
        similar = compared.where(
            F.col("common") * denominator >= union_size * numerator
        )
        return similar.select(
            "one", "other", (F.col("common") / union_size).alias("similarity")
        )

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        return store(self._similarities(pairs, sets).select("one", "other"))


@dataclass(frozen=True)
class _ShingleProfiler:
    """Executor-side logic that counts shingles and then profiles each text's shingle set."""

    shingle_words: int
    threshold: Fraction
    orders: int
    shift: int

    def count(self, batch: pa.RecordBatch) -> Iterator[KeyCounts]:
        yield count_values(np.concatenate(self._shingles(batch)) >> self.shift)

    def describe(self, batch: pa.RecordBatch, lookup: Lookup) -> pa.RecordBatch:
        sets = self._shingles(batch)
        counts = lookup(np.concatenate(sets) >> self.shift)
        frequencies = np.split(
            counts, np.cumsum([len(shingles) for shingles in sets[:-1]])
        )
        rows = map(self._profile, batch["doc_id"].to_pylist(), sets, frequencies)
        return pa.RecordBatch.from_pylist(list(rows), _PROFILE_SCHEMA)

    def _shingles(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.split(pc.ascii_lower(batch["text"]))
        hashes = words.hashes()
        ngrams = hash_ngrams(hashes, self.shingle_words)
        sets = []
        for start, end in zip(
            words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
        ):
            if end - start < self.shingle_words:
                sets.append(hash_ngrams(hashes[start:end], max(end - start, 1)))
            else:
                shingles = np.sort(ngrams[start : end - self.shingle_words + 1])
                sets.append(shingles[find_run_starts(shingles)])
        return sets

    def _profile(
        self, doc_id: int, shingles: np.ndarray, frequencies: np.ndarray
    ) -> dict:
        """Profile one document. Shingles unique to it sort first and are omitted from prefixes."""
        size, is_shared = len(shingles), frequencies > 0
        shared = shingles[is_shared]
        frequencies = frequencies[is_shared]
        prefix_length = len(shared) - math.ceil(self.threshold * size) + 1
        if not size or prefix_length < 1:
            return {"doc_id": doc_id, "size": size}
        sort_keys = [(shared, frequencies)]
        for order in range(1, self.orders):
            sort_keys.append(
                (
                    splitmix64(shared + np.uint64(order)),
                    np.frexp(frequencies)[1] // order,
                )
            )
        prefix, *other_prefixes = (
            shared[np.lexsort(keys)[:prefix_length]].view(np.int64)
            for keys in sort_keys
        )
        return {
            "doc_id": doc_id,
            "size": size,
            "digest": xxhash.xxh3_128_digest(shingles),
            "n_private": size - len(shared),
            "prefix": prefix,
            "other_prefixes": other_prefixes,
            "shingles": shared.view(np.int64),
        }


def _select_best_candidates(postings: DataFrame) -> DataFrame:
    """Pair each set with the candidate that has the most slack in its overlap bound."""
    slack = (F.col("reach") / F.col("size")).alias("spare")
    leader = F.max(F.struct(slack, -F.col("set_id"), "set_id", "size", "reach")).alias(
        "leader"
    )
    leaders = store(postings.groupBy("shingle").agg(leader))
    pairs = salted_join(postings, leaders, ["shingle"], "inner")
    pairs = pairs.where(
        "set_id != leader.set_id AND size <= leader.reach AND leader.size <= reach"
    )
    best_pairs = pairs.groupBy("set_id").agg(F.max("leader").alias("leader"))
    return _deduplicate_pairs(best_pairs, F.col("set_id"), F.col("leader.set_id"))


def _deduplicate_pairs(pairs: DataFrame, *ids: Column) -> DataFrame:
    return pairs.select(
        F.least(*ids).alias("one"), F.greatest(*ids).alias("other")
    ).distinct()


def _join_pair_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Join set columns onto both sides of each pair. Adaptive query execution handles skew."""
    for side in ("one", "other"):
        aliased = (F.col(name).alias(f"{side}_{name}") for name in columns)
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), *aliased), side)
    return pairs


def _materialize_roots(edges: DataFrame) -> DataFrame:
    return store(find_connected_components(edges).toDF("set_id", "root"))


def _attach_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``set_id``. Rows with a null key bypass the join."""
    joined = salted_join(df.where("set_id IS NOT NULL"), roots, ["set_id"], "left")
    joined = joined.withColumn("component", F.coalesce("root", "set_id")).drop("root")
    return joined.unionByName(df.where("set_id IS NULL"), allowMissingColumns=True)
