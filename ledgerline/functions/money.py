"""Money arithmetic on thousandths, exact in decimal, never through floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MODEL_MONEY = "decimal(18,2)"
MODEL_SUM = "decimal(28,2)"
DOLLARS = "decimal(38,3)"

THOUSANDTH = Decimal("0.001")


def cents(thousandths: Column) -> Column:
    """Currency units rounded to cents, halves away from zero (1005 -> 1.01)."""
    return (thousandths.cast("decimal(20,0)") * F.lit(THOUSANDTH)).cast(MODEL_MONEY)


def negated(money: Column) -> Column:
    return (-money).cast(MODEL_MONEY)


def outflow_dollars(thousandths: Column) -> Column:
    """Minus the amount in currency units, exact to the thousandth (outflows positive)."""
    return (thousandths.cast("decimal(38,0)") * F.lit(-THOUSANDTH)).cast(DOLLARS)


def sum_outflow_dollars(thousandths: Column) -> Column:
    """Aggregate: minus the summed amount in currency units, exact and unrounded."""
    return (F.sum(thousandths.cast("decimal(38,0)")) * F.lit(-THOUSANDTH)).cast(DOLLARS)


def money_sum(money: Column) -> Column:
    """Aggregate sum of per-row rounded money, widened like a SQL decimal sum."""
    return F.sum(money).cast(MODEL_SUM)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0,
                  numerator.cast("double") / denominator.cast("double"))


def exact(thousandths: Column) -> Column:
    """An amount in thousandths as a decimal with three places, without rounding."""
    return (thousandths.cast("decimal(20,0)") * F.lit(Decimal("0.001"))).cast("decimal(23,3)")
