"""Distribution tail probabilities for test statistics.

These run on small result tables (one row per feature and period), after the
distributed work is done.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_TERMS = 100


def kolmogorov_pvalue(stat: Column) -> Column:
    """Asymptotic two-sided p-value ``Q_KS(L) = 2 sum_{k>=1} (-1)^(k-1) exp(-2 k^2 L^2)``.

    The alternating series converges slowly for small ``L``; there the equivalent Jacobi
    theta form ``1 - sqrt(2 pi) / L sum_{k>=1} exp(-(2k-1)^2 pi^2 / (8 L^2))`` is used.
    The value is clipped to [0, 1] and is 1 at ``L = 0``. Built-in expressions only.
    """
    seq = F.sequence(F.lit(1), F.lit(_TERMS))
    alt = F.lit(2.0) * F.aggregate(
        seq, F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * stat * stat))
    theta = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / stat * F.aggregate(
        seq, F.lit(0.0),
        lambda acc, k: acc + F.exp(-F.pow(2 * k - 1, 2) * F.lit(math.pi ** 2) / (8 * stat * stat)))
    raw = F.when(stat <= 0, F.lit(1.0)).when(stat < 1.0, theta).otherwise(alt)
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))


def _gamma_q(a: float, x: float) -> float:
    """Regularized upper incomplete gamma function Q(a, x)."""
    if x <= 0:
        return 1.0
    log_prefix = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        # Series for P(a, x).
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_prefix))
    # Continued fraction for Q(a, x) (modified Lentz).
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return min(1.0, math.exp(log_prefix) * h)


@pandas_udf(T.DoubleType())
def chi2_pvalue(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution, ``Q(dof / 2, stat / 2)``; null for
    ``dof <= 0`` or a null statistic."""
    out = np.full(len(stat), np.nan)
    for i, (s, k) in enumerate(zip(stat, dof)):
        if pd.notna(s) and pd.notna(k) and k > 0:
            out[i] = _gamma_q(k / 2.0, s / 2.0)
    return pd.Series(out).where(~np.isnan(out), None)
