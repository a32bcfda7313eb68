"""Tail probabilities and critical values for Student's t and F. Only a few scalars are needed per model."""

from __future__ import annotations

import math

# At or above this value, three terms of Stirling's series give log-gamma to full precision.
_STIRLING_THRESHOLD = 100

_TINY = 1e-300


def f_upper_tail(f: float, df_model: float, df_resid: float) -> float:
    scaled_f = df_model * max(f, 0.0)
    total = df_resid + scaled_f
    return _incomplete_beta(
        df_resid / total, scaled_f / total, df_resid / 2, df_model / 2
    )


def t_two_sided(t: float, dof: float) -> float:
    return f_upper_tail(t * t, 1, dof)


def t_critical(confidence: float, dof: float) -> float:
    """Find the two-sided critical t value for the given confidence level by bisection."""
    low, high = 0.0, 1.0
    while t_two_sided(high, dof) > 1 - confidence:
        low, high = high, 2 * high
    while low < (mid := (low + high) / 2) < high:
        low, high = (
            (mid, high) if t_two_sided(mid, dof) > 1 - confidence else (low, mid)
        )
    return high


def _incomplete_beta(x: float, y: float, a: float, b: float) -> float:
    """Compute the regularised incomplete beta function at ``x``, where ``y`` is ``1 - x`` at full precision.

    Evaluates the continued fraction of DiDonato and Morris (1992), which stays accurate for arbitrarily large ``a``.
    """
    if x <= 0:
        return 0.0
    if y <= 0:
        return 1.0
    if x * b > y * a:
        return 1 - _incomplete_beta(y, x, b, a)
    leading_term = a * y - b * x + 1
    fraction = c = a * leading_term / (a + 1) or _TINY
    d, m = 0.0, 0
    while abs(c * d - 1) > 1e-15:
        m += 1
        common_term = m * (b - m) * x / (a + 2 * m - 1)
        numerator = common_term * x * (a + m - 1) * (a + b + m - 1) / (a + 2 * m - 1)
        denominator = (
            m + common_term + (a + m) * (leading_term + m * (1 + y)) / (a + 2 * m + 1)
        )
        c = (denominator + numerator / c) or _TINY
        d = 1 / ((denominator + numerator * d) or _TINY)
        fraction *= c * d
    log_x, log_y = (
        (math.log(x), math.log1p(-x)) if x < y else (math.log1p(-y), math.log(y))
    )
    return math.exp(a * log_x + b * log_y - _log_beta(min(a, b), max(a, b))) / fraction


def _log_beta(small: float, large: float) -> float:
    """Compute log-beta, using Stirling's series for large arguments to avoid cancellation between log-gammas."""
    total = small + large
    if large < _STIRLING_THRESHOLD:
        return math.lgamma(small) + math.lgamma(large) - math.lgamma(total)

    def stirling_correction(z: float) -> float:
        return 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)

    log_gamma_diff = (
        small - small * math.log(total) - (large - 0.5) * math.log1p(small / large)
    )
    return (
        math.lgamma(small)
        + log_gamma_diff
        + stirling_correction(large)
        - stirling_correction(total)
    )
