"""Column expressions: cleaning rules, calendar labels and keyed random draws.

All expressions are built-in Spark functions, so they compile into
whole-stage code and are evaluated on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names by order_dow, where 0 is Sunday.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Display order of day names in reports: the working week first, Sunday last.
WEEK_DISPLAY_ORDER = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

PLACEHOLDER_DEPARTMENT = "missing"
UNKNOWN_TIME_SLOT = "Unknown Time Slot"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clean_line(department: str | Column = "department") -> Column:
    """True for lines whose department is set and is not the placeholder.

    ``department != 'missing'`` alone is NULL for a NULL department, so the
    NULL test is spelled out to make the predicate total.
    """
    d = _col(department)
    return d.isNotNull() & (d != F.lit(PLACEHOLDER_DEPARTMENT))


def has_prior_order(gap: str | Column = "days_since_prior_order") -> Column:
    """True when the raw order gap is a number (not NULL, not NaN)."""
    g = _col(gap)
    return g.isNotNull() & ~F.isnan(g)


def clean_gap(gap: str | Column = "days_since_prior_order", sentinel: int = -1) -> Column:
    """Integer order gap: truncated toward zero, ``sentinel`` for NULL or NaN."""
    g = _col(gap)
    return F.when(g.isNull() | F.isnan(g), F.lit(sentinel)).otherwise(g.try_cast("int"))


def positive_log(c: str | Column) -> Column:
    """Natural log, NULL where the value is not positive."""
    x = _col(c)
    return F.when(x > 0, F.log(x.cast("double")))


def day_name(dow: str | Column = "order_dow") -> Column:
    """Sunday .. Saturday for 0 .. 6, NULL for any other value."""
    d = _col(dow)
    expr = None
    for i, name in enumerate(DAY_NAMES):
        expr = F.when(d == i, F.lit(name)) if expr is None else expr.when(d == i, F.lit(name))
    return expr


def weekday_position(day: str | Column = "order_day") -> Column:
    """Display position Monday 1 .. Sunday 7; anything else (NULL too) is 8."""
    d = _col(day)
    pos = F.array_position(F.array(*[F.lit(n) for n in WEEK_DISPLAY_ORDER]), d)
    return F.coalesce(F.nullif(pos, F.lit(0)), F.lit(len(WEEK_DISPLAY_ORDER) + 1)).cast("int")


def time_slot(dow: str | Column = "order_dow", hour: str | Column = "order_hour_of_day") -> Column:
    """'Weekday'/'Weekend' plus Morning, Afternoon, Evening or Night.

    Weekday is day 1-5 and Weekend day 0 or 6; Morning is hour 6-11,
    Afternoon 12-17, Evening 18-21 and Night 22-23 or 0-5.  Any other day or
    hour, or a NULL, gives 'Unknown Time Slot' (``concat`` propagates NULL).
    """
    d, h = _col(dow), _col(hour)
    day_part = F.when(d.between(1, 5), F.lit("Weekday")).when(d.isin(0, 6), F.lit("Weekend"))
    day_time = (
        F.when(h.between(6, 11), F.lit("Morning"))
        .when(h.between(12, 17), F.lit("Afternoon"))
        .when(h.between(18, 21), F.lit("Evening"))
        .when(h.between(22, 23) | h.between(0, 5), F.lit("Night"))
    )
    return F.coalesce(F.concat(day_part, F.lit(" "), day_time), F.lit(UNKNOWN_TIME_SLOT))


_UNIT_BITS = 53


def keyed_uniform(seed: int, salt: str, key: Sequence[str | Column]) -> Column:
    """A uniform draw in [0, 1) that depends only on (seed, salt, key values).

    Unlike ``rand(seed)``, the value does not depend on how rows are split
    into partitions, so a seeded sample or split is the same on any cluster
    and is recomputed identically when an executor is lost.  Use a different
    ``salt`` for every random step so that steps stay independent.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[_col(k) for k in key])
    mask = F.lit((1 << _UNIT_BITS) - 1).cast("long")
    return h.bitwiseAND(mask).cast("double") / F.lit(float(1 << _UNIT_BITS))
