"""Built-in Spark expressions for the metrics' arithmetic.

All of these stay inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(c: Column | str) -> Column:
    """An instant (``timestamp``) as UTC wall-clock time (``timestamp_ntz``).

    Counted from 1970, so neither the session's time zone nor its clock changes matter.
    """
    micros = F.unix_micros(F.col(c) if isinstance(c, str) else c)
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz"))


def month_label(c: Column | str) -> Column:
    """Calendar month of a date or zoneless timestamp as ``yyyy-MM``."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def month_index(c: Column | str) -> Column:
    """Months since year 0: ``year * 12 + month``; differences are calendar months."""
    col = F.col(c) if isinstance(c, str) else c
    return F.year(col) * 12 + F.month(col)


def percent_half_even(part: Column, whole: Column, digits: int = 1) -> Column:
    """``part / whole * 100`` rounded half to even; NULL when ``whole`` is 0."""
    return F.bround(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), digits)


def jaccard(common: Column, size_a: Column, size_b: Column, digits: int = 4) -> Column:
    """``common / (size_a + size_b - common)`` rounded half up."""
    union = size_a + size_b - common
    return F.round(common.cast("double") / union.cast("double"), digits)
