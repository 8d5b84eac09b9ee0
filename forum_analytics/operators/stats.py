"""Distribution tails and published critical values used by the time-series tests.

These run inside tasks on small numbers; no statistics library is needed.
"""

from __future__ import annotations

import math

# MacKinnon (1994) response-surface coefficients for the Dickey-Fuller test
# with a constant and one series: bounds, switch point, and polynomial
# coefficients (constant term first) for small and large p-values.
ADF_C_TAU_MAX = 2.74
ADF_C_TAU_MIN = -18.83
ADF_C_TAU_STAR = -1.61
ADF_C_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_C_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)

# MacKinnon, Haug and Michelis (1999) 95% critical values of the Johansen trace
# statistic without deterministic terms, for 1, 2, ... 12 series (k - r).
JOHANSEN_TRACE_95_NO_DET = (
    4.1296, 12.3212, 24.2761, 40.1749, 60.0627, 83.9383,
    111.7797, 143.6691, 179.5199, 219.4051, 263.2603, 311.1288,
)


def normal_cdf(x: float) -> float:
    """Standard normal distribution function."""
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def normal_two_sided_p(z: float) -> float:
    """Two-sided standard normal p-value of a z statistic."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution with integer degrees of freedom."""
    if x <= 0:
        return 1.0
    if df % 2 == 0:
        term = math.exp(-x / 2.0)
        total = term
        for r in range(1, df // 2):
            term *= (x / 2.0) / r
            total += term
        return min(1.0, total)
    chi = math.sqrt(x)
    total = math.erfc(chi / math.sqrt(2.0))
    if df > 1:
        density = math.exp(-x / 2.0) / math.sqrt(2.0 * math.pi)
        term = chi
        acc = term
        for r in range(2, (df - 1) // 2 + 1):
            term *= x / (2 * r - 1)
            acc += term
        total += 2.0 * density * acc
    return min(1.0, total)


def adf_p_value_constant(stat: float) -> float:
    """MacKinnon's approximate p-value of an ADF statistic (constant, one series)."""
    if stat > ADF_C_TAU_MAX:
        return 1.0
    if stat < ADF_C_TAU_MIN:
        return 0.0
    coef = ADF_C_SMALL_P if stat <= ADF_C_TAU_STAR else ADF_C_LARGE_P
    return normal_cdf(sum(c * stat ** i for i, c in enumerate(coef)))


def adf_max_lag(n_obs: int, n_trend: int = 1) -> int:
    """Default largest lag of the ADF search: ceil(12 (T/100)^(1/4)), capped by the sample."""
    lag = int(math.ceil(12.0 * (n_obs / 100.0) ** 0.25))
    return max(0, min(n_obs // 2 - n_trend - 1, lag))
