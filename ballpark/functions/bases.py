"""Column expressions for bases, plays and baserunning outcomes.

All functions take and return :class:`pyspark.sql.Column` objects built from
native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Base codes used in the loaded tables: batter (no base), first, second,
# third, home.
BATTER, FIRST, SECOND, THIRD, HOME = "B", "1B", "2B", "3B", "HM"
SCORING_POSITION = (SECOND, THIRD)

# Runner reasons that count as a stolen-base attempt: a case-insensitive LIKE
# pattern whose ``_`` stands for any one character.
STEAL_REASON_PATTERN = "%stolen_base%"
# Reasons for which a runner who is out has lost the base held.
LOST_BASE_PATTERNS = (STEAL_REASON_PATTERN, "%caught_stealing%", "%pickoff%")

# Play texts used by the extra-base rule; matched exactly.
SINGLE, DOUBLE = "Single", "Double"


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_base(col: ColumnOrName) -> Column:
    """Map a raw base text to ``B``, ``1B``, ``2B``, ``3B`` or ``HM``.

    Null or empty gives ``B``. Otherwise the first matching rule wins: the
    text contains ``1``, ``2`` or ``3``; or ``score`` / ``home`` in any case.
    Anything else passes through unchanged, so unknown codes stay visible to
    the length check.
    """
    c = _c(col)
    low = F.lower(c)
    return (
        F.when(c.isNull() | (c == ""), F.lit(BATTER))
        .when(c.contains("1"), F.lit(FIRST))
        .when(c.contains("2"), F.lit(SECOND))
        .when(c.contains("3"), F.lit(THIRD))
        .when(low.contains("score") | low.contains("home"), F.lit(HOME))
        .otherwise(c)
    )


def previous_base(col: ColumnOrName) -> Column:
    """The base before a normalised base: the last base held safely by a runner
    put out at ``col``. ``2B``→``1B``, ``3B``→``2B``, ``HM``→``3B``, else ``B``."""
    c = _c(col)
    return (
        F.when(c == SECOND, F.lit(FIRST))
        .when(c == THIRD, F.lit(SECOND))
        .when(c == HOME, F.lit(THIRD))
        .otherwise(F.lit(BATTER))
    )


def resolve_end_base(out_base: ColumnOrName = "outBase", end: ColumnOrName = "end",
                     is_out: ColumnOrName = "isOut") -> Column:
    """Base where the leg ended: the normalised out base for an out, else the
    normalised ``end``. A null out flag counts as safe."""
    return F.when(out_or_false(is_out), normalize_base(out_base)).otherwise(normalize_base(end))


def resolve_reached_base(endbase: ColumnOrName = "endbase", is_out: ColumnOrName = "isOut") -> Column:
    """Last base held safely: ``endbase`` when safe, else the base before it."""
    return F.when(out_or_false(is_out), previous_base(endbase)).otherwise(_c(endbase))


def flag_risp(startbase: ColumnOrName = "startbase") -> Column:
    """Runner starts in scoring position (second or third)."""
    return _c(startbase).isin(*SCORING_POSITION)


def flag_first_to_third(startbase: ColumnOrName = "startbase", endbase: ColumnOrName = "endbase",
                        event: ColumnOrName = "event") -> Column:
    """First to third by ``endbase`` (outs count), not on a home run."""
    return (_c(startbase) == FIRST) & (_c(endbase) == THIRD) & ~is_home_run(event)


def flag_second_to_home(startbase: ColumnOrName = "startbase", endbase: ColumnOrName = "endbase",
                        event: ColumnOrName = "event") -> Column:
    """Second to home by ``endbase`` (outs count), not on a home run."""
    return (_c(startbase) == SECOND) & (_c(endbase) == HOME) & ~is_home_run(event)


def out_or_false(col: ColumnOrName) -> Column:
    """A null out flag counts as safe when deriving bases and flags."""
    return F.coalesce(_c(col), F.lit(False))


def is_home_run(event: ColumnOrName) -> Column:
    """Lower-cased play text contains ``home run`` or ``homerun``; null is false."""
    low = F.lower(_c(event))
    return F.coalesce(low.contains("home run") | low.contains("homerun"), F.lit(False))


def is_steal_reason(reason: ColumnOrName) -> Column:
    """Runner reason matches the stolen-base pattern (null stays null)."""
    return _c(reason).ilike(STEAL_REASON_PATTERN)


def is_out_running(reason: ColumnOrName) -> Column:
    """Runner reason names a steal, a caught stealing or a pickoff (null stays null)."""
    return reduce(or_, (_c(reason).ilike(pattern) for pattern in LOST_BASE_PATTERNS))


def successful_steal(reason: ColumnOrName = "movementreason", is_out: ColumnOrName = "is_out") -> Column:
    """Steal reason and not out. A null out flag or reason gives null (no steal)."""
    return is_steal_reason(reason) & ~_c(is_out)


def caught_stealing(reason: ColumnOrName = "movementreason", is_out: ColumnOrName = "is_out") -> Column:
    """Steal reason and out. A null out flag or reason gives null."""
    return is_steal_reason(reason) & _c(is_out)


def extra_base_on_single(
    eventtype: ColumnOrName = "eventtype",
    startbase: ColumnOrName = "startbase",
    reachedbase: ColumnOrName = "reachedbase",
) -> Column:
    """On a play text exactly ``Single``: first to third or home, or second to home."""
    s, r = _c(startbase), _c(reachedbase)
    return (_c(eventtype) == SINGLE) & (
        ((s == FIRST) & r.isin(THIRD, HOME)) | ((s == SECOND) & (r == HOME))
    )


def extra_base_on_double(
    eventtype: ColumnOrName = "eventtype",
    startbase: ColumnOrName = "startbase",
    reachedbase: ColumnOrName = "reachedbase",
) -> Column:
    """On a play text exactly ``Double``: first to home."""
    return (_c(eventtype) == DOUBLE) & (_c(startbase) == FIRST) & (_c(reachedbase) == HOME)


def aggressive_advance(
    first_to_third: ColumnOrName = "is_firsttothird",
    second_to_home: ColumnOrName = "is_secondtohome",
) -> Column:
    """First to third or second to home on one play."""
    return _c(first_to_third) | _c(second_to_home)
