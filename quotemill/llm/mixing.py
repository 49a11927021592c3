"""Temperature-based source mixing, which upsamples small sources and downsamples large ones.

A source's weight is its share of the tokens raised to an exponent, then normalized: 1 keeps the
natural mixture and 0 weights all sources equally. The exponent is found by bisection. Each source
is then read in blocks, reshuffled every epoch, until its share of the token budget is used up.
Tokens are delimited by ASCII whitespace.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from quotemill.llm.tables import store, unwrap_rows, wrap_row
from quotemill.llm.words import Words, iter_text_slices

# Each Spark job evaluates every exponent that this many bisection steps could reach.
_HALVINGS_PER_JOB, _JOBS = 8, 3
# A single task sorts a source's blocks, so cap their number and let the block size grow instead.
_MAX_BLOCKS = 1 << 20
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TemperatureMix:
    """Flattens the source mixture until it reaches the target entropy or the epoch limit.

    - ``token_budget``: number of tokens to sample; defaults to the corpus total.
    - ``target_entropy``: entropy of the weights, in bits. By default, ``evenness`` interpolates it
      between the natural and uniform mixtures. The mixture is never sharpened to meet it.
    - ``max_epochs``: maximum number of passes over any source.

    Null is treated as a separate source. Documents without tokens are never sampled, and a source
    with only such documents has no weight. Duplicate rows and null ids are sampled as usual.
    """

    token_budget: int | None = None
    target_entropy: float | None = None
    evenness: float = 0.75
    max_epochs: float = 4.0
    block_tokens: int = 1 << 14
    seed: int = 0

    def weights(self, documents: DataFrame) -> DataFrame:
        """Return each ``source`` with its ``tokens``, ``exponent``, ``weight`` and ``quota``."""
        return self._weights(self._counted(documents)).drop("name")

    def draw(self, documents: DataFrame) -> DataFrame:
        """Sample documents, returning one row per occurrence with all input columns.

        A source never exceeds its quota, and falls short of it by less than one document. The added
        columns, which replace any of the same name, are ``n_tokens``, the zero-based ``epoch``, the
        source's ``weight``, and a ``position`` from 0 to 1 that interleaves the sources evenly.
        """
        counted_docs = self._counted(documents)
        token_counts = store(counted_docs.drop("document"))
        sources = self._weights(token_counts)
        max_tokens = sources.agg(F.max("tokens")).first()[0] or 1
        n_blocks = min(math.ceil(max_tokens / self.block_tokens), _MAX_BLOCKS)
        block = F.pmod("lot", F.lit(n_blocks)).alias("block")

        blocks = token_counts.groupBy("name", block).agg(
            F.sum("n_tokens").alias("size")
        )
        epoch_blocks = store(blocks).join(sources, "name")
        epoch_blocks = epoch_blocks.withColumn(
            "epoch", F.expr("explode(sequence(0, int(quota DIV tokens)))")
        )
        shuffle_key = F.xxhash64(F.lit(self.seed), "name", "epoch", "block")
        epoch_window = Window.partitionBy("name", "epoch").orderBy(shuffle_key, "block")
        token_offset = (
            F.col("epoch") * F.col("tokens")
            + F.sum("size").over(epoch_window)
            - F.col("size")
        )
        sampled_blocks = epoch_blocks.withColumn("spent", token_offset).filter(
            "spent < quota"
        )

        block_window = Window.partitionBy("name", "block").orderBy("lot")
        running_tokens = F.sum("n_tokens").over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        sampled = counted_docs.select("*", block).withColumn("within", running_tokens)
        sampled = sampled.join(sampled_blocks, ["name", "block"]).filter(
            "spent + within <= quota"
        )
        sampled = sampled.withColumn(
            "position", F.expr("(spent + within - n_tokens / 2) / quota")
        )
        return unwrap_rows(sampled, ["n_tokens", "epoch", "weight", "position"])

    def _counted(self, documents: DataFrame) -> DataFrame:
        # Mark the UDF nondeterministic so that Spark doesn't evaluate it again for the filter.
        count_udf = F.arrow_udf(_count_tokens, "BIGINT").asNondeterministic()
        counted_docs = documents.select(
            wrap_row(),
            "source",
            F.to_json(F.array("source")).alias("name"),
            F.xxhash64(F.lit(self.seed), "doc_id", "text").alias("lot"),
            count_udf("text").alias("n_tokens"),
        )
        return counted_docs.filter("n_tokens > 0")

    def _weights(self, token_counts: DataFrame) -> DataFrame:
        sources = store(
            token_counts.groupBy("source", "name").agg(
                F.sum("n_tokens").alias("tokens")
            )
        )
        total_tokens, n_sources = sources.selectExpr(
            "coalesce(sum(tokens), 0)", "count(*)"
        ).first()
        budget = total_tokens if self.token_budget is None else self.token_budget
        exponent, normalizer = (
            self._bisect(sources, n_sources, total_tokens, budget)
            if n_sources
            else (1.0, 1.0)
        )
        weight = F.pow("tokens", F.lit(exponent)) / normalizer
        quota = F.floor(weight * budget * (1 + _TOLERANCE))
        columns = {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
        return sources.withColumns(columns)

    def _bisect(
        self, sources: DataFrame, n_sources: int, total_tokens: int, budget: int
    ) -> tuple[float, float]:
        """Return the lowest exponent within the entropy and epoch limits, and its normalizer.

        Entropy and repetition both decrease as the exponent increases. There may be as many sources
        as documents, so they are not collected to the driver.
        """
        if budget > self.max_epochs * total_tokens:
            raise ValueError(
                f"{budget} tokens take over {self.max_epochs} epochs of {total_tokens}."
            )
        trials = _evaluate_exponents(sources, 0.0, 1.0)
        target_entropy, natural_entropy = self.target_entropy, trials[-1].entropy
        if target_entropy is None:
            target_entropy = natural_entropy + self.evenness * (
                math.log2(n_sources) - natural_entropy
            )

        def is_feasible(trial: Row) -> bool:
            slack = min(
                target_entropy - trial.entropy,
                self.max_epochs - trial.top_rate * budget,
            )
            return slack >= -_TOLERANCE

        for job in range(1, _JOBS + 1):
            low = 0
            high = 0 if is_feasible(trials[0]) else len(trials) - 1
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (
                    (low, middle) if is_feasible(trials[middle]) else (middle, high)
                )
            if job == _JOBS or low == high:
                break
            trials = _evaluate_exponents(
                sources, trials[low].exponent, trials[high].exponent
            )
        return trials[high].exponent, trials[high].scale


def _evaluate_exponents(sources: DataFrame, low: float, high: float) -> list[Row]:
    """Compute the entropy and maximum per-token source weight for evenly spaced exponents."""
    steps = 2**_HALVINGS_PER_JOB
    grid = sources.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
    grid = grid.withColumn("exponent", low + F.col("step") * ((high - low) / steps))
    raw_weight = F.pow("tokens", "exponent")
    normalizer = F.sum(raw_weight)
    trials = grid.groupBy("exponent").agg(
        normalizer.alias("scale"),
        (
            F.log2(normalizer) - F.sum(raw_weight * F.log2(raw_weight)) / normalizer
        ).alias("entropy"),
        (F.max(raw_weight / F.col("tokens")) / normalizer).alias("top_rate"),
    )
    return sorted(trials.collect())


def _count_tokens(texts: pa.Array) -> pa.Array:
    counts = [Words.split(texts[chunk]).counts() for chunk in iter_text_slices(texts)]
    return pa.array(np.concatenate(counts))
