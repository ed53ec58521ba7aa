"""Rounding rules of the reports.

Reports round a double the way a SQL ``double -> numeric`` cast followed by
``ROUND(x, 2)`` does: the double is first written with 15 significant
digits, which removes binary noise left by summing in different orders, and
the decimal is then rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(col: Column | str, scale: int = 2) -> Column:
    """Round a double to ``scale`` decimals, half away from zero, after
    reducing it to 15 significant digits. Null stays null. From 1e20 up,
    where 15 digits leave no decimals to round, only the reduction applies.
    """
    c = F.col(col) if isinstance(col, str) else col
    fifteen = F.format_string("%.14e", c)
    rounded = F.round(fifteen.try_cast("decimal(38,18)"), scale).cast("double")
    return F.when(c.isNotNull(), F.coalesce(rounded, fifteen.try_cast("double")))


def pct2(part: Column | str, total: Column | str) -> Column:
    """``100 * part / total`` rounded to two decimals, half away from zero,
    computed exactly in integers; null when ``total`` is 0 or null.

    Both inputs are non-negative counts.
    """
    p = (F.col(part) if isinstance(part, str) else part).cast("decimal(38,0)")
    t = (F.col(total) if isinstance(total, str) else total).cast("decimal(38,0)")
    num = p * 20000 + t
    den = t * 2
    hundredths = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(t > 0, hundredths.cast("double") / F.lit(100.0))
