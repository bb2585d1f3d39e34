"""Mixing sources to target weights.

Each source gets a token budget. Whole passes over the source (epochs) come first;
what is left of the budget is filled by weighted sampling without replacement
(Efraimidis and Spirakis): every document draws an exponential key divided by its quality
weight, and documents are taken in key order until the budget is met.

No source is ever sorted as a whole. Sizes are summed per range of keys, the range
that holds the end of the budget is found from those sums, narrowed once more, and only
the documents of that last range are put in order. The result per source is a cut
value, so the corpus itself is neither shuffled nor sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
#: Characters that are rare in prose and common in mark-up, tables and noise.
SYMBOL = r"[#$%&*|!<>{}\[\]=@\\/+_~^0-9]+"
RANGES = 256


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """Quality weight from 0.05 to 1: lower, the more symbols and digits stand in the text."""
    symbols = 1 - F.length(F.regexp_replace(text, SYMBOL, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.05), 1 - 5 * F.coalesce(symbols, F.lit(0.0)))


def exponential_key(seed: int, weight: Column, *identity: Column) -> Column:
    """Exponential draw divided by ``weight``; the same row always draws the same key."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11)
    uniform = (bits + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def measure(docs: DataFrame, seed: int = 7, size: Column | None = None, quality: Column | None = None) -> DataFrame:
    """``docs`` with its size (``_size``) and its sampling key (``_key``)."""
    text = F.col("text")
    weight = prose_weight(text) if quality is None else quality
    return docs.withColumns({
        "_size": word_count(text) if size is None else size,
        "_key": exponential_key(seed, weight, F.col("doc_id"), text),
    })


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target of each source from ``(source, source_size)``.

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share`` times
    the whole size by weight. No target exceeds ``most`` times its source; the excess goes to
    the others by weight. In order of ``cap / weight`` the capped sources come first, so
    one running sum finds the common level of the rest.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("_room", "_rank")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
    return (
        sizes.withColumn("_rank", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.get(cycle, F.col("_rank") % len(weights)))
        .withColumn("_cap", F.lit(float(most)) * F.col("source_size"))
        .withColumn("_room", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", level / F.sum("_weight").over(after))
        .withColumn("_common", F.max(F.when(F.col("_level") < F.col("_room"), F.col("_level"))).over(everything))
        .withColumn("target", F.least("_cap", F.col("_common") * F.col("_weight")))
        .drop("_rank", "_weight", "_cap", "_room", "_level", "_common")
    )


def plan_mix(measured: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source: its size, target, whole epochs and the cut in key order for the rest.

    ``measured`` comes from :func:`measure` and is read four times, so pass a written
    table of its narrow columns when the text is large.
    """
    sizes = measured.groupBy("source").agg(
        F.coalesce(F.sum("_size"), F.lit(0)).alias("source_size"), F.avg("_key").alias("_scale"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = source_targets(sizes, weights, share, most).withColumn("epochs", epochs)
    plan = written(plan.withColumn("_left", F.col("target") - F.col("epochs") * F.col("source_size")), "mix_targets")

    ranged = with_plan(measured.select("source", "_size", "_key"), plan).withColumn("_range", key_range())
    coarse = _budget_end(ranged.withColumn("_part", F.floor(F.col("_range") / RANGES)))
    narrowed = _within(ranged.withColumn("_part", F.floor(F.col("_range") / RANGES)), coarse)
    fine = _budget_end(narrowed.withColumn("_part", F.col("_range")))
    last = _within(narrowed.withColumn("_part", F.col("_range")), fine)
    in_order = Window.partitionBy("source").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.sum("_size").over(in_order), F.lit(0)) + F.col("_size") / 2
    cut = (
        last.withColumn("_fits", reached <= F.col("_left"))
        .groupBy("source")
        .agg(F.max("_range").alias("cut_range"), F.max(F.when(F.col("_fits"), F.col("_key"))).alias("cut_key"))
    )
    return written(with_plan(cut.select(F.col("source").alias("cut_source"), "cut_range", "cut_key"), plan, "cut_source", "right")
                   .drop("cut_source", "_left"), "mix_plan")


def with_plan(rows: DataFrame, plan: DataFrame, name: str = "source", how: str = "inner") -> DataFrame:
    """Join rows to the one line of their source; a null source is a source of its own."""
    plan = plan.withColumnRenamed("source", "_source")
    joined = rows.join(plan, rows[name].eqNullSafe(plan["_source"]), how)
    return joined.drop("_source") if name == "source" else joined.withColumnRenamed("_source", "source")


def key_range() -> Column:
    """Monotone range number of a key, spread evenly whatever the scale of the weights."""
    return F.floor(F.col("_key") / (F.col("_key") + F.col("_scale")) * RANGES * RANGES)


def _budget_end(rows: DataFrame) -> DataFrame:
    """Per source, the part in which the rest of the budget ends, and what is left on entering it."""
    parts = rows.groupBy("source", "_part").agg(F.sum("_size").alias("_sum"), F.first("_left").alias("_left"))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    end = parts.where((F.col("_before") < F.col("_left")) & (F.col("_left") <= F.col("_before") + F.col("_sum")))
    return written(end.select("source", F.col("_part").alias("_end"), (F.col("_left") - F.col("_before")).alias("_rest")), "mix_ranges")


def _within(rows: DataFrame, end: DataFrame) -> DataFrame:
    """The rows of the parts that hold the ends of the budgets."""
    joined = with_plan(rows, end).where(F.col("_part") == F.col("_end"))
    return joined.drop("_left", "_part", "_end").withColumnRenamed("_rest", "_left")


def copies() -> Column:
    """How often the mix takes a document, from its key and the plan of its source."""
    chosen = (key_range() < F.col("cut_range")) | ((key_range() == F.col("cut_range")) & (F.col("_key") <= F.col("cut_key")))
    return F.col("epochs") + F.coalesce(chosen, F.lit(False)).cast("int")


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """One row per document: ``size``, its source's ``source_size`` and ``target``, and ``taken``.

    A null or empty text has size 0 and is taken as 0 words. Rows equal in id and text share one
    decision. The sum of ``taken`` misses a target by half the size of one document at
    most. Sources without words have target 0. An empty table gives an empty result.
    """
    measured = written(measure(docs.select("doc_id", "text", "source")).drop("text"), "mix_sizes")
    rows = with_plan(measured, plan_mix(measured, **options)).withColumn("copies", copies())
    return rows.select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target",
        (F.col("copies") * F.col("_size")).cast("long").alias("taken"), "source", "copies")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` in the proportions of the mix: rows left out, kept once, or repeated.

    All columns are kept. Cases are as in :func:`mix_report`.
    """
    narrow = written(measure(docs.select("doc_id", "text", "source")).drop("text"), "mix_sizes")
    plan = plan_mix(narrow, **options)
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), "doc_id", "text", "source")
    rows = with_plan(measure(rows, size=F.lit(0)), plan).select("_doc", F.explode(F.array_repeat(F.lit(1), copies().cast("int"))).alias("_copy"))
    return rows.select("_doc.*")
