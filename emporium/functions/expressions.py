"""Column expressions shared by every layer.

All money stays in exact decimals. Ratios are computed at high scale and
then rounded half away from zero (Spark's ``round``), so results never pick
up binary floating point error or a second rounding step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result types used throughout the marts and metrics.
MONEY = "decimal(20,2)"  # one rounded per-row amount
MONEY_SUM = "decimal(38,2)"  # a sum of money over many rows
RATIO = "decimal(20,2)"  # a rounded ratio or percentage
COORD = "decimal(20,8)"  # a rounded mean coordinate

# Operands of a division are cast to this type. Dividing two decimal(20,2)
# values keeps 18 fractional digits, so the final 2-place rounding is exact
# in practice; wider operands would let Spark cut the quotient to 6 places.
_OPERAND = "decimal(20,2)"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Age bands used for customers and seller contacts: label and inclusive
# bounds, in order; NULL ages are 'unknown'.
AGE_BANDS = [
    ("under_18", None, 17),
    ("18_24", 18, 24),
    ("25_34", 25, 34),
    ("35_44", 35, 44),
    ("45_54", 45, 54),
    ("55_plus", 55, None),
]


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(x: Column | str, dtype: str = MONEY) -> Column:
    """Round half away from zero to 2 places and fix the result type."""
    return F.round(col(x), 2).cast(dtype)


def ratio(n: Column | str, d: Column | str) -> Column:
    """``round(n / d, 2)``; NULL when ``d`` is 0 or NULL."""
    num = col(n).cast(_OPERAND)
    den = col(d).cast(_OPERAND)
    return F.round(F.try_divide(num, den), 2).cast(RATIO)


def pct(n: Column | str, d: Column | str) -> Column:
    """``round(100 * n / d, 2)``; NULL when ``d`` is 0 or NULL."""
    num = (col(n).cast(_OPERAND) * F.lit(100).cast("decimal(3,0)")).cast("decimal(22,2)")
    den = col(d).cast(_OPERAND)
    return F.round(F.try_divide(num, den), 2).cast(RATIO)


def exact_mean(x: Column | str) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded to 2 places."""
    return ratio(F.sum(col(x).cast(_OPERAND)), F.count(col(x)))


def money_sum(x: Column | str) -> Column:
    """Aggregate: exact sum, NULL when there is no value."""
    return F.sum(col(x)).cast(MONEY_SUM)


def sum_if(cond: Column, x: Column | str) -> Column:
    """Aggregate: sum of ``x`` over rows where ``cond`` holds (NULL if none)."""
    return F.sum(F.when(cond, col(x))).cast(MONEY_SUM)


def key_digest(key: Column | str) -> Column:
    """A 16-byte digest of an id, to count distinct ids or match them: a shuffle of it moves half as much as the id's text."""
    return F.unhex(F.md5(col(key)))


def count_if(cond: Column) -> Column:
    """Aggregate: number of rows where ``cond`` is true; NULL counts as false."""
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def flag(cond: Column) -> Column:
    """0/1 integer flag; a NULL condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def age_band(age: Column | str) -> Column:
    """Label an age with its band; NULL gives 'unknown'."""
    a = col(age)
    expr = None
    for label, lo, hi in AGE_BANDS:
        if lo is None:
            cond = a <= hi
        elif hi is None:
            cond = a >= lo
        else:
            cond = a.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(col(d).cast("date"), "month")


def month_offset(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later``."""
    a, b = col(later), col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def add_months(d: Column | str, n: Column | str | int) -> Column:
    return F.add_months(col(d), n if not isinstance(n, str) else F.col(n))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock, whatever the session's time zone."""
    seconds = (col(end) - col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def mean_elapsed(micros_sum: Column | str, rows: Column | str, unit_micros: int) -> Column:
    """Exact mean of summed microseconds over ``rows`` rows, in a unit of so many microseconds, rounded to 2 places."""
    whole = (col(rows).cast("decimal(20,0)") * F.lit(unit_micros).cast("decimal(12,0)")).cast("decimal(22,0)")
    return F.round(F.try_divide(col(micros_sum).cast("decimal(24,0)"), whole), 2).cast(RATIO)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end`` (timestamps), exact, rounded to 2 places."""
    days = elapsed_micros(start, end).cast("decimal(20,0)") / F.lit(MICROS_PER_DAY).cast("decimal(12,0)")
    return F.round(days, 2).cast(RATIO)


def whole_days(end: Column | str, start: Column | str) -> Column:
    """Whole days between two dates."""
    return F.datediff(col(end), col(start)).cast("int")
