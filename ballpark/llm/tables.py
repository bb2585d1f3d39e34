"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.session import cut_lineage


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    The rows are then fixed: a lost executor costs a re-read, not a
    recomputation. The planner also knows the size of a written table, so it
    broadcasts a small one by itself and splits hot keys when it joins a large one.
    """
    return cut_lineage(df, purpose)


def small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that hands texts to Python in small batches.

    The default of 10,000 rows at a time takes much memory when texts are long.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    return docs


def row_print(doc_id: Column, text: Column) -> Column:
    """Hash that tells rows apart; rows equal in id and text share it."""
    return F.xxhash64(doc_id, text)


def keep_one_of_each(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``members`` marks as surplus.

    ``members`` lists the rows of all groups with more than one row as
    ``(doc_id, print, kept)``, with ``print`` from :func:`row_print`. Rows equal in id and
    text cannot be told apart: if one of them is kept, one copy of them stays.
    """
    rows = members.groupBy("doc_id", "print").agg(F.max("kept").alias("kept"), F.count("*").alias("copies"))
    rows = written(rows.where("not kept or copies > 1"), "surplus_rows")
    own = "_" * max(map(len, docs.columns)) + "print"  # longer than any name that is taken
    listed = docs.withColumn(own, row_print(F.col("doc_id"), F.col("text")))

    def select(how: str, some: DataFrame) -> DataFrame:
        same = listed["doc_id"].eqNullSafe(some["doc_id"]) & (listed[own] == some["print"])
        return listed.join(some, same, how)

    kept_once = rows.where("kept")
    if kept_once.isEmpty():
        return select("left_anti", rows).select(*docs.columns)
    once = select("left_semi", kept_once).dropDuplicates(["doc_id", own])
    return select("left_anti", rows).unionByName(once).select(*docs.columns)
