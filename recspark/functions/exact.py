"""Order-independent sums and means of floating-point values.

A sum of doubles depends on the order in which tasks add their partial results, so two runs of the same
evaluation can differ in the last bit; a selection that breaks ties by configuration order would then
pick different winners. Casting each term to DECIMAL(38, 18) before summing makes the sum exact, hence
the same in any order. Terms are rounded to 18 decimals; magnitudes up to 10^20 are supported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,18)"


def exact_sum(c: Column) -> Column:
    """Sum of ``c`` computed in fixed-point decimal, so it does not depend on summation order."""
    return F.sum(c.cast(EXACT))


def exact_avg(c: Column) -> Column:
    """Mean of ``c`` as a double, computed from an exact fixed-point sum (null over no values)."""
    return (F.sum(c.cast(EXACT)) / F.count(c)).cast("double")
