"""Tail probabilities of the chi-square, F and t distributions, for test statistics already aggregated in Spark.

Uses the series and continued fractions from the NIST Digital Library of Mathematical Functions, chapter 8.
"""

import itertools
import math
from collections.abc import Iterable

_PRECISION = 1e-15
_TINY = 1e-300


def chi_square_p_value(statistic: float, dof: float) -> float:
    """Return P(X > statistic) for a chi-square variable."""
    shape, x = dof / 2, statistic / 2
    if x <= 0:
        return 1.0
    if not math.isfinite(x):
        return 0.0 if x == math.inf else math.nan
    prefactor = math.exp(shape * math.log(x) - x - math.lgamma(shape))
    if x >= shape + 1:
        terms = ((n * (shape - n), x + 2 * n + 1 - shape) for n in itertools.count(1))
        return prefactor / _continued_fraction(x + 1 - shape, terms)
    total = term = 1 / shape
    for n in itertools.count(1):
        term *= x / (shape + n)
        total += term
        if term < total * _PRECISION:
            break
    return 1 - prefactor * total


def f_p_value(statistic: float, dof_between: float, dof_within: float) -> float:
    """Return P(X > statistic) for an F variable."""
    odds = statistic * dof_between / dof_within
    if odds <= 0:
        return 1.0
    if not math.isfinite(odds):
        return 0.0 if odds == math.inf else math.nan
    a, b = dof_within / 2, dof_between / 2
    prefactor = math.exp(
        b * math.log(odds) - (a + b) * math.log1p(odds) - _log_beta(a, b)
    )
    if odds > (b + 1) / (a + 1):
        return prefactor / (a * _beta_continued_fraction(1 / (1 + odds), a, b))
    return 1 - prefactor / (b * _beta_continued_fraction(odds / (1 + odds), b, a))


def two_sided_t_p_value(statistic: float, dof: float) -> float:
    """Return P(|X| > |statistic|) for a Student's t variable, whose square follows an F distribution."""
    return f_p_value(statistic * statistic, 1, dof)


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # With billions of rows, subtracting the two large log-gammas loses precision, so use Stirling's series instead.
    difference = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(a + b) - 1
    )
    return math.lgamma(small) - difference + small / (12 * large * (a + b))


def _beta_continued_fraction(x: float, a: float, b: float) -> float:
    def odd_term(m: int) -> float:
        return -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))

    def even_term(m: int) -> float:
        return m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))

    return _continued_fraction(
        1 + odd_term(0),
        (
            (-odd_term(m - 1) * even_term(m), 1 + even_term(m) + odd_term(m))
            for m in itertools.count(1)
        ),
    )


def _continued_fraction(b0: float, terms: Iterable[tuple[float, float]]) -> float:
    """Evaluate b0 + a1 / (b1 + a2 / (b2 + ...)) for the (a, b) pairs in ``terms`` using Lentz's method."""
    value = c = b0 or _TINY
    d = 0.0
    for numerator, denominator in terms:
        c = (denominator + numerator / c) or _TINY
        d = 1 / ((denominator + numerator * d) or _TINY)
        value *= c * d
        if not abs(c * d - 1) > _PRECISION:
            break
    return value
