"""Null-safe arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL becomes lo (greatest skips NULLs)."""
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
