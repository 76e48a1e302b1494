"""Rates and confidence intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_of(numerator: str, denominator: str) -> Column:
    """Return the ratio of two count columns as a percentage, rounded half up to two decimals.

    A zero denominator yields 0.00. Integer division keeps the rounding exact: with doubles,
    23 / 160 would round down to 14.37.
    """
    basis_points = (
        f"(20000 * `{numerator}` + `{denominator}`) div (2 * `{denominator}`)"
    )
    return F.expr(
        f"CAST(if(`{denominator}` > 0, {basis_points}, 0) * 0.01 AS DECIMAL(12, 2))"
    )


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score interval bounds, without continuity correction."""
    center = successes + z * z / 2
    margin = z * F.sqrt(successes * (1 - successes / trials) + z * z / 4)
    denominator = trials + z * z
    lower = F.when(successes == 0, 0.0).otherwise((center - margin) / denominator)
    upper = F.when(successes == trials, 1.0).otherwise((center + margin) / denominator)
    return lower, upper
