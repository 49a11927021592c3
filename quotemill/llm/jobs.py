"""Jobs that each apply one operator to the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import context_trees, quality, repeats, sharding, toxicity
from quotemill.llm.decontamination import Decontaminator
from quotemill.llm.jaccard import JaccardJoin
from quotemill.llm.mixing import TemperatureMix
from quotemill.llm.tables import held_out, read_table

SHARDS = 8


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature-sample as many tokens as the corpus has, with one row per sampled document."""
    return TemperatureMix().draw(read_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 75% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(4, 2)
    model = quality.fit(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 35+ words; return each document's word counts and cleaned-text digest."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = repeats.remove_repeats(texts)
    normalized = F.regexp_replace(
        F.nvl("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalized), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after adding one more.

    Placement is by document id (``law`` is ``key``). The eight shards fill two regions of two
    racks, so a ninth starts a new region and documents move only to it. Null text counts as empty.
    """
    content = F.nvl("text", F.lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = sharding.compute_placement(
        F.col("doc_id"), sharding.build_uniform_layout(SHARDS + 1)
    )["shard"]
    return sharding.assign_shards(
        manifest, sharding.build_uniform_layout(SHARDS)
    ).select(
        *manifest.columns,
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
        "region",
        "rack"
    )


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under context trees trained on 6/7 of the corpus."""
    return context_trees.score_documents(
        read_table(spark, data_dir, "documents"), held_out(7, 2)
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of 0.9 or more on three-word shingles."""
    join = JaccardJoin(shingle_words=3, threshold=0.9)
    return join.groups(read_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on 80% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    model = toxicity.fit(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per document and benchmark item in it, with up to 20% of item words edited."""
    documents = read_table(spark, data_dir, "documents")
    return Decontaminator().matches(documents, read_table(spark, data_dir, "benchmark"))
