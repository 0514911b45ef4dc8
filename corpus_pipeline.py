"""From raw documents to training shards.

Each stage gets the documents that the one before it kept, as written to
Parquet, and returns those that go on.  All stages but the last return the
columns of the document table; the last adds the shard of every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm import contamination, mixing, quality, sharding, simhash
from tallyspark.llm.common import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; documents labelled as good are the trusted text."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of 4-word shingles link at 4 or fewer differing bits."""
    return simhash.keep_one_of_each_group(docs, shingle=4, most_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold 10 consecutive words of a benchmark item, or a shorter item whole."""
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources weigh 1, 2, 3 and so on in turn."""
    return mixing.take_mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each row's shard, of 40 with nearly equal bytes."""
    return sharding.with_shards(docs, 40)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
