"""Small, JVM-side column expressions used across the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div_or_zero(num, den) -> Column:
    """``num / den``, or 0 when ``den`` is 0 or NULL."""
    num, den = _col(num), _col(den)
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(num / den)


def div_or_null(num, den) -> Column:
    """``num / den``, or NULL when ``den`` is 0 or NULL."""
    num, den = _col(num), _col(den)
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num / den)


def safe_share(num, den) -> Column:
    """Share used by the daily signals: ``num / den``, or 0 when ``|den| <= 1e-9`` or NULL."""
    num, den = _col(num), _col(den)
    return F.when(den.isNull() | (F.abs(den) <= 1e-9), F.lit(0.0)).otherwise(num / den)


def sum_or_zero(c) -> Column:
    """Sum skipping NULLs, 0 when every value is NULL (pandas' ``sum``)."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def finite_or_zero(c) -> Column:
    """The value, or 0 when it is NULL, NaN or infinite."""
    c = _col(c).cast("double")
    bad = c.isNull() | F.isnan(c) | (c == float("inf")) | (c == float("-inf"))
    return F.when(bad, F.lit(0.0)).otherwise(c)
