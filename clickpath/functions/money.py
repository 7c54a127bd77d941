"""Exact money sums.

Billing amounts are doubles with cents.  Summing doubles gives results that
depend on the order rows are added in, so two runs over the same data with a
different partitioning (or a retried task) can differ in the last bits.
Amounts are therefore summed as decimals, which is exact and
order-independent, and converted back to double once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision of one amount while summing: up to 20 integer digits and 8
# decimals; a sum of such decimals has 38 digits of precision.
AMOUNT_DECIMAL = "decimal(28,8)"
# Larger amounts, infinite ones and NaN are no such decimals and are summed as doubles.
DECIMAL_LIMIT = 1e20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(cost: Column | str, null_as_zero: bool = True) -> Column:
    """A billing amount as a decimal ready for exact summing; 0 if it is too large for one."""
    c = _col(cost)
    exact = F.when(F.abs(c) < DECIMAL_LIMIT, c.cast(AMOUNT_DECIMAL)).when(c.isNotNull(), F.lit(0))
    exact = exact.cast(AMOUNT_DECIMAL)
    return F.coalesce(exact, F.lit(0).cast(AMOUNT_DECIMAL)) if null_as_zero else exact


def _beyond(cost: Column | str) -> Column:
    """What :func:`amount` leaves out: amounts that no decimal holds, else 0."""
    c = _col(cost)
    return F.when(c.isNull() | (F.abs(c) < DECIMAL_LIMIT), F.lit(0.0)).otherwise(c)


def exact_sum(cost: Column | str, null_as_zero: bool = True) -> Column:
    """Sum of amounts as double, computed exactly.

    With ``null_as_zero`` a group whose amounts are all null sums to 0.0;
    otherwise it follows SQL and gives null.  Amounts from 1e20, infinite ones
    and NaN enter the sum as doubles.
    """
    return F.sum(amount(cost, null_as_zero)).cast("double") + F.sum(_beyond(cost))


def exact_sum_if(condition: Column, cost: Column | str) -> Column:
    """Sum of amounts (null as 0) over rows meeting ``condition``; 0.0 when none do."""
    exact = F.sum(F.when(condition, amount(cost))).cast("double")
    return F.coalesce(exact + F.sum(F.when(condition, _beyond(cost))), F.lit(0.0))
