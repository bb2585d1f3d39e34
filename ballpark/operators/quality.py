"""Load-time data checks as Spark jobs.

Each candidate row carries ``_violations``: an array of
``struct(rule, column_name, bad_value)`` for every rule it breaks. The rules
come from the table contracts in :mod:`ballpark.schemas`:

* ``not_null``     a required column is null (unconverted dates included),
* ``bad_value``    a text that does not convert (reported by the type check),
* ``too_long``     a string longer than its limit, counted in characters,
* ``bad_uuid``     a non-null UUID column that is not 8-4-4-4-12 hex digits,
* ``primary_key``  the row's key is held by more than one candidate row,
* ``team_count``   a line-score game without exactly two batting teams.

A game whose candidate rows break any rule is set aside from that table only;
the other games load. The reports below aggregate the same arrays, so the
checks and the load can never disagree.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.functions.scalar import is_uuid
from ballpark.schemas import TableContract

VIOLATIONS = "_violations"
ROW_BAD = "_row_bad"
REJECTED = "_game_rejected"

# Rule -> quarantine reason label. ``bad_value`` has no label of its own: an
# unconverted text is also null after conversion and so counts as ``not_null``.
RULE_LABELS = {
    "not_null": "not_null",
    "too_long": "too_long",
    "bad_uuid": "bad_uuid",
    "primary_key": "primary_key",
    "team_count": "team_count",
}
TYPE_RULES = ("bad_value", "too_long", "bad_uuid")


@dataclass(frozen=True)
class Check:
    """A rule: the row breaks it when ``cond`` is true."""

    cond: Column
    rule: str
    column_name: str | None = None
    bad_value: Column | None = None

    def only_when(self, gate: Column) -> "Check":
        return replace(self, cond=gate & self.cond)


def violation(rule: str, column_name: str | None = None, bad_value: Column | None = None) -> Column:
    """One violation record."""
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(column_name).cast("string").alias("column_name"),
        (bad_value.cast("string") if bad_value is not None else F.lit(None).cast("string")).alias("bad_value"),
    )


def contract_checks(contract: TableContract) -> list[Check]:
    """Not-null, length and UUID checks of a table contract, over its output columns."""
    checks = [Check(F.col(c).isNull(), "not_null", c) for c in contract.required]
    checks += [Check(F.length(F.col(c)) > n, "too_long", c, F.col(c)) for c, n in contract.max_lengths.items()]
    checks += [
        Check(F.col(c).isNotNull() & ~is_uuid(c), "bad_uuid", c, F.col(c)) for c in contract.uuid_columns
    ]
    return checks


def with_violations(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Attach ``_violations`` (the records of broken rules) and ``_row_bad``.

    ``_row_bad`` is a plain boolean OR of the rule conditions. Records are
    built only for rows that break a rule; ``_violations`` is null for the others.
    """
    checks = list(checks)
    records = F.array(*[F.when(c.cond, violation(c.rule, c.column_name, c.bad_value)) for c in checks])
    bad = F.lit(False)
    for c in checks:
        bad = bad | F.coalesce(c.cond, F.lit(False))
    return df.withColumn(ROW_BAD, bad).withColumn(VIOLATIONS, F.when(F.col(ROW_BAD), F.filter(records, lambda v: v.isNotNull())))


def flag_rejected_games(df: DataFrame, game_unit: list[str]) -> DataFrame:
    """Mark every row of a game that has at least one violating row.

    A window over the game unit; the input is already partitioned by it, so
    this adds no shuffle.
    """
    w = Window.partitionBy(*game_unit)
    return df.withColumn(REJECTED, F.bool_or(ROW_BAD).over(w))


def accepted_rows(candidates: DataFrame, contract: TableContract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of games without any violation, in the contract's columns and types
    (plus any ``keep`` columns, such as the folder date)."""
    return candidates.filter(~F.col(REJECTED)).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.schema.fields], *keep
    )


def _exploded(candidates: DataFrame, table_name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    # The boolean flag is cheap; the violation records are built only for the
    # rows that break a rule.
    return candidates.filter(F.col(ROW_BAD)).select(
        F.lit(table_name).alias("table_name"),
        F.col("gamepk").cast("long").alias("gamepk"),
        *extra,
        F.explode(VIOLATIONS).alias("v"),
    )


def null_report(candidates: DataFrame, contract: TableContract) -> DataFrame:
    """``(table_name, gamepk, column_name, null_rows)`` for required nulls.

    Looks at the required columns themselves, so that no other check is evaluated.
    """
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in contract.required]), lambda c: c.isNotNull())
    any_missing = reduce(or_, [F.col(c).isNull() for c in contract.required])
    return (
        candidates.where(any_missing)
        .select(F.lit(contract.name).alias("table_name"), F.col("gamepk").cast("long").alias("gamepk"), F.explode(missing).alias("column_name"))
        .groupBy("table_name", "gamepk", "column_name")
        .agg(F.count("*").alias("null_rows"))
    )


def type_report(candidates: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, gamepk, column_name, bad_value, rows)`` for type, length and UUID rules."""
    return (
        _exploded(candidates, table_name)
        .filter(F.col("v.rule").isin(*TYPE_RULES))
        .groupBy(
            "table_name",
            "gamepk",
            F.col("v.column_name").alias("column_name"),
            F.col("v.bad_value").alias("bad_value"),
        )
        .agg(F.count("*").alias("rows"))
    )


def reasons_by_game(candidates: DataFrame, table_name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """``(table_name, gamepk, reasons)`` for every game set aside from a table.

    ``extra`` columns (such as the folder date) are carried into the key.
    """
    label = F.element_at(
        F.create_map(*[x for kv in RULE_LABELS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]),
        F.col("v.rule"),
    )
    return (
        _exploded(candidates, table_name, extra)
        .select("table_name", "gamepk", *extra, label.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("table_name", "gamepk", *extra)
        .agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with the number of rows."""
    return df.groupBy(*keys).agg(F.count("*").alias("occurrences")).filter(F.col("occurrences") > 1)


def load_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, games, rows)`` of loaded tables, one aggregation each."""
    parts = [
        t.agg(
            F.countDistinct("gamepk").alias("games"),
            F.count("*").alias("rows"),
        ).select(F.lit(name).alias("table_name"), "games", "rows")
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
