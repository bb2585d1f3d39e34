"""From raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before it kept, and the folder of the corpus tables. All but the
last return documents with their columns unchanged, so stages can be run and inspected one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.llm import exact_dedup, mixing, near_dedup, packing, quality, queries
from ballpark.llm.tables import read_table
from ballpark.session import scratch_path, short_lived_tables


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of poor quality. The model learns from ``labels`` of all folds but one."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"), queries.fold(F.col("doc_id")) != 0)
    return quality.keep_good(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat documents until each source has its share."""
    return mixing.mix_documents(docs)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into sequences of up to 4096 tokens."""
    return packing.pack_documents(docs, queries.vocabulary())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the output of each is written before the next one reads it.

    Tables that a stage makes for itself are removed when it is done.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "pipeline")
        with short_lived_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
