"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the SparkSession, the previous stage's output and the directory of the corpus
tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import quality, sharding
from quotemill.llm.decontamination import Decontaminator
from quotemill.llm.jaccard import JaccardJoin
from quotemill.llm.jobs import SHARDS
from quotemill.llm.mixing import TemperatureMix
from quotemill.llm.tables import read_table, store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on all labels and drop rejected, null and blank documents."""
    return quality.fit(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Documents with no words are kept. Rows are deduplicated by ID, and null IDs are dropped.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with an exact or fuzzy benchmark match. Documents with no words are kept."""
    return Decontaminator().keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count.

    Returns one row per draw. Documents with no words are dropped; null counts as its own source.
    """
    input_df = docs.select(
        "doc_id", "text", "source", F.struct("*").dropFields("text").alias("rest")
    )
    sampled_df = TemperatureMix().draw(input_df)
    return sampled_df.select(
        *(c if c == "text" else sampled_df.rest[c].alias(c) for c in docs.columns)
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot`` columns without filtering any rows."""
    return sharding.assign_shards(docs, sharding.build_uniform_layout(SHARDS))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
