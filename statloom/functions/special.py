"""Special functions needed by the statistical operators that Spark does not provide."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from statloom.functions.arrays import double_array
from statloom.runtime import ship_package

# Probabilities below this are reported as 0 because they are close to losing precision to underflow.
MIN_PROBABILITY = 1e-300

_FACTORIAL_TABLE_SIZE = 64


def log_factorial(n: Column) -> Column:
    """Compute ln(n!) to double precision, using a lookup table for small n and Stirling's series otherwise."""
    table = double_array([math.lgamma(k + 1) for k in range(_FACTORIAL_TABLE_SIZE)])
    x = n.cast("double")
    series = (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x
    stirling = (x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + series
    return F.when(n < _FACTORIAL_TABLE_SIZE, F.get(table, n.cast("int"))).otherwise(
        stirling
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Compute the sigmoid 1 / (1 + exp(-log_odds)) without overflow."""
    exp_neg_abs = np.exp(-np.abs(log_odds))
    probability = np.where(log_odds >= 0, 1.0, exp_neg_abs) / (1 + exp_neg_abs)
    return np.where(probability < MIN_PROBABILITY, 0.0, probability)


def x_log_x(counts: np.ndarray) -> np.ndarray:
    """Compute n ln n for integer counts, with 0 ln 0 = 0."""
    return counts * np.log(np.maximum(counts, 1), dtype=np.float64)


def normal_cdf(z: np.ndarray) -> np.ndarray:
    return 0.5 * np.fromiter(
        map(math.erfc, (-z / math.sqrt(2)).tolist()), float, len(z)
    )


def safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, default: float = math.nan
) -> np.ndarray:
    """Divide element-wise, returning `default` where the denominator is 0."""
    shape = np.broadcast_shapes(np.shape(numerator), np.shape(denominator))
    return np.divide(
        numerator,
        denominator,
        out=np.full(shape, float(default)),
        where=np.asarray(denominator) != 0,
    )


def chi_square_tails(statistics: np.ndarray, dof: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper chi-square tail probabilities for each statistic.

    With h = statistic / 2, the terms exp(-h) h^a / Gamma(a + 1) sum to the lower tail for a = dof/2, dof/2 + 1, ... and
    to the upper tail for a = dof/2 - 1, dof/2 - 2, ... Summing the smaller tail preserves its relative precision.
    """
    order, is_low = dof / 2, statistics < dof
    low = statistics[is_low] / 2
    high = statistics[~is_low] / 2

    @np.errstate(divide="ignore")
    def compute_term(h: np.ndarray, a: float) -> np.ndarray:
        return np.exp(a * np.log(h) - h - math.lgamma(a + 1))

    upper = sum(compute_term(high, order - k) for k in range(1, dof // 2 + 1))
    if dof % 2:
        upper += 2 * normal_cdf(-np.sqrt(2 * high))
    lower = np.zeros(len(low))
    term = compute_term(np.maximum(low, 0), order)
    while (term > lower * 1e-17).any():
        order += 1
        lower, term = lower + term, term * low / order
    smaller_tail = np.empty(len(statistics))
    smaller_tail[is_low], smaller_tail[~is_low] = lower, upper
    is_low |= statistics <= 0
    return np.where(is_low, smaller_tail, 1 - smaller_tail), np.where(
        is_low, 1 - smaller_tail, smaller_tail
    )


def chi_square_p(statistic: Column, dof: Column, two_sided: bool = False) -> Column:
    """Return the chi-square p-value: the upper tail, or twice the smaller tail if `two_sided`. Propagates nulls."""
    ship_package(SparkSession.active())

    @F.pandas_udf("double")
    def p_value(statistics: pd.Series, dofs: pd.Series) -> pd.Series:
        p = np.full(len(statistics), np.nan)
        for group_dof, group in statistics.dropna().groupby(dofs):
            lower, upper = chi_square_tails(group.to_numpy(float), int(group_dof))
            p[group.index] = 2 * np.minimum(lower, upper) if two_sided else upper
        return pd.Series(np.where(p < MIN_PROBABILITY, 0.0, p))

    return p_value(statistic, dof)
