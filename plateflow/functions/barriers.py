"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def optimizer_barrier(expr: Column) -> Column:
    """Wrap `expr` so the optimizer cannot inline it. Use at most once per select.

    Spark inlines a column's expression into every filter and join key that references it, then
    evaluates each copy. Generator output is not inlined, so this explodes a one-element array.
    """
    return F.explode(F.array(expr))
