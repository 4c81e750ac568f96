"""Statistical column expressions evaluated on the JVM.

Tail probabilities come from Apache Commons Math, which ships with Spark, so
p-values stay inside the plan. ``try_reflect`` returns NULL on bad input
instead of failing; it is marked non-deterministic, so callers apply these
expressions to aggregated rows, never inside an aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularized incomplete beta function."""
    return F.call_function(
        "try_reflect", F.lit(_BETA), F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double"),
    ).cast("double")


def correlation_p_value(r, n) -> Column:
    """Two-sided p of a correlation r over n points (Student t with n - 2 df).

    p = I(1 - r^2; (n - 2) / 2, 1 / 2). NULL when r is NULL or n < 3.
    """
    r, n = _col(r), _col(n)
    x = F.least(F.greatest(F.lit(1.0) - r * r, F.lit(0.0)), F.lit(1.0))
    return F.when(r.isNotNull() & (n > 2), regularized_beta(x, (n - 2) / 2.0, F.lit(0.5)))


def erfc(x) -> Column:
    """Complementary error function."""
    return F.call_function("try_reflect", F.lit(_ERF), F.lit("erfc"), _col(x).cast("double")).cast("double")


def normal_cdf(z) -> Column:
    """Standard normal distribution function, Phi(z) = erfc(-z / sqrt 2) / 2."""
    return 0.5 * erfc(-_col(z) / math.sqrt(2.0))


def log_gamma(x) -> Column:
    return F.call_function("try_reflect", F.lit(_GAMMA), F.lit("logGamma"), _col(x).cast("double")).cast("double")


def key_uniform(key, salt: str) -> Column:
    """A reproducible uniform number in [0, 1) from a key and a salt.

    The first 13 hex digits (52 bits) of md5(key || '|' || salt), read as an
    integer and divided by 2^52. Being a pure function of the key, it does
    not depend on partitioning or task retries, unlike ``rand``.
    """
    h = F.substring(F.md5(F.concat(_col(key).cast("string"), F.lit("|" + salt))), 1, 13)
    return F.conv(h, 16, 10).cast("long") / float(2 ** 52)


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or NULL (never an ANSI divide-by-zero error)."""
    return F.try_divide(_col(a), _col(b))


def clip(x, lo, hi) -> Column:
    """Clip x into [lo, hi]; NULL stays NULL (``greatest`` alone would turn NULL into lo)."""
    x = _col(x)
    return F.when(x.isNull(), None).when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def pearson_from_moments(n, sx, sy, sxx, syy, sxy) -> Column:
    """Pearson r from count and raw power sums; NULL when either side is constant."""
    n, sx, sy, sxx, syy, sxy = map(_col, (n, sx, sy, sxx, syy, sxy))
    cov = sxy - sx * sy / n
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    return F.when((n >= 2) & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))


def pearson_agg(x, y) -> Column:
    """Pearson correlation as an aggregate that never divides by zero.

    Uses the covariance and sample variances Spark computes with stable
    online updates; a constant side gives NULL.
    """
    x, y = _col(x), _col(y)
    return F.try_divide(F.covar_samp(x, y), F.sqrt(F.var_samp(x) * F.var_samp(y)))
