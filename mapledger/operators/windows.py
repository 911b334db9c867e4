"""Row-count windows over time series that are never gap-filled.

Both windows count rows, not calendar days: a day without activity has no
row and does not shorten the window. The series are one row per day, week or
month, so an unpartitioned window over them is small.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def trailing_avg(col: str, order: str, preceding: int = 7) -> Column:
    """Mean over this row and up to ``preceding`` earlier rows (short at the start)."""
    w = Window.orderBy(order).rowsBetween(-preceding, 0)
    return F.avg(col).over(w)


def rolling_mean(col: str, order: str, n: int = 7) -> Column:
    """Mean over exactly ``n`` rows ending here; NULL until ``n`` rows exist."""
    w = Window.orderBy(order).rowsBetween(1 - n, 0)
    return F.when(F.count(col).over(w) == n, F.avg(col).over(w))


def running_total(col: str, order: str) -> Column:
    """Cumulative sum in ``order``."""
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(col).over(w)
