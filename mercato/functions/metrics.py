"""Business measures defined once, as Spark ``Column`` expressions.

All averages, percentages and rates are computed exactly in integer or
decimal arithmetic and rounded once, half away from zero, at the end.
``round(avg(x), 2)`` would round twice (the decimal average already carries
six decimals), and floating point would make ``x.xx5`` boundaries unstable.
Durations are taken in microseconds, summed as ``decimal(38,0)`` so that
billions of rows cannot overflow, and truncated toward zero.

Every expression stays inside Spark's code generation; none needs Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def dec0(c: Column) -> Column:
    """Cast to ``decimal(38,0)``, the exact integer type used for sums."""
    return c.cast("decimal(38,0)")


def int_div(a: Column, b: Column) -> Column:
    """Exact integer division truncating toward zero; NULL when ``b`` is 0 or NULL."""
    return F.when(b == 0, F.lit(None)).otherwise(F.call_function("div", dec0(a), dec0(b)))


def scaled_step(scale: int) -> Column:
    """The decimal ``10^-scale`` as a literal of scale ``scale``."""
    if scale == 0:
        return F.lit(1).cast("decimal(1,0)")
    return F.lit("0." + "0" * (scale - 1) + "1").cast(f"decimal({scale + 1},{scale})")


def rounded_ratio(num: Column, den: Column, scale: int, precision: int = 20) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals.

    ``num`` and ``den`` must be integral (long or scale-0 decimal) so the
    division is exact. NULL when ``den`` is 0 or either side is NULL.
    The result is ``decimal(precision, scale)``.
    """
    n = dec0(num)
    d = dec0(den)
    two = F.lit(2).cast("decimal(1,0)")
    factor = F.lit(10**scale).cast("decimal(38,0)")
    magnitude = dec0(two * F.abs(n) * factor + F.abs(d))
    quotient = int_div(magnitude, dec0(two * F.abs(d)))
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return (dec0(signed) * scaled_step(scale)).cast(f"decimal({precision},{scale})")


def unscaled(c: Column, scale: int) -> Column:
    """A decimal of scale ``scale`` as the exact integer ``c * 10^scale``."""
    return dec0(c * F.lit(10**scale).cast("decimal(38,0)"))


def exact_mean(c: Column, in_scale: int, out_scale: int = 2, precision: int = 20) -> Column:
    """Aggregate: mean of non-NULL ``c`` (a decimal or integer of scale
    ``in_scale``), rounded once half away from zero; NULL over no values."""
    total = unscaled(F.sum(c), in_scale)
    count = F.count(c) * F.lit(10**in_scale)
    return rounded_ratio(total, count, out_scale, precision)


def exact_mean_from_parts(total: Column, count: Column, in_scale: int, out_scale: int = 2, precision: int = 20) -> Column:
    """Like :func:`exact_mean` for a sum and a count computed earlier."""
    return rounded_ratio(unscaled(total, in_scale), count * F.lit(10**in_scale), out_scale, precision)


def percent_where(cond: Column, scale: int = 2, precision: int = 7) -> Column:
    """Aggregate: ``100 * rows where cond / all rows``, rounded once."""
    return rounded_ratio(F.count_if(cond) * 100, F.count(F.lit(1)), scale, precision)


def percent(num: Column, den: Column, scale: int = 2, precision: int = 7) -> Column:
    """``100 * num / den`` from integral counts, rounded once."""
    return rounded_ratio(dec0(num) * 100, den, scale, precision)


def fraction(num: Column, den: Column, scale: int = 4, precision: int = 10) -> Column:
    """``num / den`` from integral counts, as a fraction rounded once."""
    return rounded_ratio(num, den, scale, precision)


def micros_between(start: Column, end: Column) -> Column:
    """Signed elapsed time ``end - start`` in microseconds (bigint)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """Signed elapsed time ``end - start`` in whole seconds, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def duration_sum(start: Column, end: Column) -> Column:
    """Aggregate: exact sum of ``end - start`` in microseconds, ``decimal(38,0)``."""
    return F.sum(dec0(micros_between(start, end)))


def duration_count(start: Column, end: Column) -> Column:
    """Aggregate: number of rows where both timestamps are present."""
    return F.count(micros_between(start, end))


def truncated_mean_from_parts(total_micros: Column, count: Column, unit_micros: int) -> Column:
    """Mean duration in whole units (seconds or days), truncated toward zero."""
    return int_div(total_micros, dec0(count) * F.lit(unit_micros).cast("decimal(38,0)")).cast("bigint")


def mean_duration(start: Column, end: Column, unit_micros: int = MICROS_PER_SECOND) -> Column:
    """Aggregate: mean of ``end - start`` over rows with both timestamps,
    exact to the microsecond, truncated toward zero to whole units."""
    return truncated_mean_from_parts(duration_sum(start, end), duration_count(start, end), unit_micros)


def is_late(delivered: Column, estimated: Column) -> Column:
    """Delivered strictly after the estimate, compared as timestamps."""
    return delivered > estimated


def label_or(c: Column, label: str) -> Column:
    """Replace NULL by a label; other values keep their exact text."""
    return F.coalesce(c, F.lit(label))
