"""The corpus pipeline from raw documents to packed sequences."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from ballpark.llm.tables import read_table


def test_every_stage_works_on_what_the_one_before_kept(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    packed = corpus_pipeline.run(spark, folder)
    whole = packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.min("offset").alias("first")).collect()
    assert whole and all(0 < r.tokens <= 4096 and r.first == 0 for r in whole)

    docs = read_table(spark, folder, "documents")
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    good = {r.doc_id for r in corpus_pipeline.keep_good_texts(spark, docs, folder).collect()}
    kept = [labels[i] for i in good if labels.get(i) is not None]
    assert kept.count(1) >= 0.9 * list(labels.values()).count(1) and kept.count(0) <= 0.1 * list(labels.values()).count(0)
    used = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert used <= good
