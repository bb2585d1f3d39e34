"""General scalar column expressions: parsing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# ISO-8601 instant as delivered in the games feed: date, ``T`` or space, time
# with optional fraction, then ``Z`` or a numeric offset.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
# Calendar date ``YYYY-MM-DD``.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# UUID text: 8-4-4-4-12 hexadecimal digits of either case, joined by hyphens.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_game_time(col: ColumnOrName) -> Column:
    """Text to timestamp when it is an ISO-8601 instant, else null."""
    c = _c(col)
    return F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))


def parse_game_date(col: ColumnOrName) -> Column:
    """``YYYY-MM-DD`` text to a date when it is a valid calendar date, else null."""
    c = _c(col)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def is_uuid(col: ColumnOrName) -> Column:
    """True when the text is a UUID; null stays null."""
    return _c(col).rlike(UUID_PATTERN)


def floor_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Exact integral division ``a div b`` of non-negative ``a`` by positive ``b``.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the decimal quotient
    is an integer and converts to a long without rounding.
    """
    a, b = _c(a).cast("long"), _c(b).cast("long")
    return ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")


def rounded_ratio(num: ColumnOrName, den: ColumnOrName, scale: int = 4) -> Column:
    """``num / den`` rounded half up to ``scale`` decimals, exactly, as a double.

    For non-negative counts, ``(2·10^s·n + d) div (2·d)`` is the half-up
    rounding of ``10^s·n / d``; dividing by ``10^s`` gives the nearest double
    of the rounded decimal. Null when ``den`` is 0 or null.
    """
    n, d = _c(num).cast("long"), _c(den).cast("long")
    factor = 10 ** scale
    rounded = F.when(d > 0, floor_div(F.lit(2 * factor) * n + d, F.lit(2) * d))
    return rounded.cast("double") / F.lit(float(factor))


def success_rate(ok: ColumnOrName, failed: ColumnOrName, scale: int = 4) -> Column:
    """Rounded ``ok / (ok + failed)``; null when there was no attempt."""
    return rounded_ratio(ok, _c(ok) + _c(failed), scale)


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Plain ``num / den`` as a double; null when ``den`` is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
