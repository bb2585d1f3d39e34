"""Exact duplicates by merging runs of digests in rounds.

Each document is reduced to a digest of its text without white space. Documents are dealt to
lanes by id, each lane builds a run with one entry per digest, and runs are merged
sixteen at a time until one is left. An entry always carries the best document so far, so a text with
millions of copies reaches a later round as one entry per lane. Spark sorts the entries of
a merge by digest, since the entries cannot be updated in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.tables import keep_one_of_each, row_print, written

#: Runs of the first round and runs merged into one in each later round.
LANES, FAN_IN = 256, 16
DIGEST = ["digest", "check"]


def without_space(text: Column) -> Column:
    """Text without ASCII white space; empty for null."""
    text = F.coalesce(text, F.lit(""))
    for space in " \n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def digests(docs: DataFrame) -> DataFrame:
    """One narrow row per document: SHA-256 of the text and what decides which copy stays.

    ``check`` is a second, independent hash. Texts count as equal when both agree.
    """
    text = F.col("_plain")
    return (
        docs.select("doc_id", row_print(F.col("doc_id"), F.col("text")).alias("print"),
                    F.coalesce(F.length("text"), F.lit(0)).alias("chars"), without_space(F.col("text")).alias("_plain"))
        .select("doc_id", "print", "chars", F.unhex(F.sha2(text, 256)).alias("digest"), F.xxhash64(text).alias("check"),
                F.monotonically_increasing_id().alias("row"))
    )


def merge_runs(rows: DataFrame) -> DataFrame:
    """Best document and number of copies of each digest, merged round by round.

    The longest original text wins, then the smallest id; a null id loses to any other.
    """
    rank = F.struct(-F.col("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    runs = rows.select(*DIGEST, rank.alias("best"), F.lit(1).alias("copies"), F.pmod(F.xxhash64("row"), F.lit(LANES)).alias("lane"))
    lanes = LANES
    while True:
        runs = runs.groupBy(*DIGEST, "lane").agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
        if lanes == 1:
            return runs.drop("lane")
        lanes = max(1, lanes // FAN_IN)
        runs = runs.withColumn("lane", F.col("lane") % lanes)


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document: the copy that stays, the size of its group, and whether it is that copy.

    Null counts as empty text, and all texts of white space alone are equal to it.
    Of repeated rows with one id exactly one is kept. An empty table gives an empty result.
    """
    rows = written(digests(docs), "digests")
    groups = written(merge_runs(rows).where("copies > 1"), "digest_groups")
    rows, best = rows.alias("rows"), groups.alias("groups")
    same = [F.col(f"rows.{c}") == F.col(f"groups.{c}") for c in DIGEST]
    alone = F.col("copies").isNull()
    return rows.join(best, same, "left").select(
        "doc_id",
        F.when(alone, F.col("rows.doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("best.row"))).alias("kept"),
        F.lower(F.hex("rows.digest")).alias("text_sha256"),
        "print",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document per text, all columns kept; cases as in :func:`duplicate_report`."""
    return keep_one_of_each(docs, duplicate_report(docs).where("group_size > 1").select("doc_id", "print", "kept"))
