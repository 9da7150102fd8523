"""Distribution functions for the drift tests and residual plots.

Tail probabilities are evaluated on small aggregated tables (one row per
column and group), so they run as vectorized pandas UDFs over exact ``math``
routines.  The inverse normal runs on every residual row and is therefore a
JVM-side expression.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewatch.functions.expressions import horner

# The UDFs below travel to the Python workers by value, so executors need
# only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_sf(z: float) -> float:
    """Upper tail of the standard normal distribution."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def two_sided_normal_p(z: float) -> float:
    """2 * (1 - Phi(|z|))."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution with integer degrees of freedom.

    Uses the closed forms of the regularized upper incomplete gamma function for
    integer and half-integer shapes.
    """
    if dof <= 0:
        return 1.0
    if x <= 0:
        return 1.0
    half = x / 2.0
    if dof % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, dof // 2):
            term *= half / i
            total += term
        return min(1.0, math.exp(-half) * total)
    total = math.erfc(math.sqrt(half))
    if dof > 1:
        term = math.sqrt(half) * 2.0 / math.sqrt(math.pi)
        acc = term
        for i in range(1, (dof - 1) // 2):
            term *= half / (i + 0.5)
            acc += term
        total += math.exp(-half) * acc
    return min(1.0, max(0.0, total))


def ks_p_value(d: float, n: int, m: int) -> float:
    """Asymptotic two-sample Kolmogorov-Smirnov p-value.

    p = 2 * sum_{k>=1} (-1)^(k-1) exp(-2 k^2 lambda^2), lambda = D sqrt(nm/(n+m)),
    capped to [0, 1] and 1 when lambda is 0.
    """
    if n <= 0 or m <= 0 or d is None:
        return None
    lam = d * math.sqrt(n * m / (n + m))
    if lam <= 0:
        return 1.0
    k = np.arange(1, 101, dtype=np.float64)
    if lam < 1.0:  # the same function as a series that converges fast for small lambda
        tail = np.sum(np.exp(-((2 * k - 1) * math.pi / lam) ** 2 / 8))
        return min(1.0, max(0.0, 1.0 - math.sqrt(2 * math.pi) / lam * float(tail)))
    signs = np.where(k % 2 == 1, 1.0, -1.0)
    p = 2.0 * float(np.sum(signs * np.exp(-2.0 * k * k * lam * lam)))
    return min(1.0, max(0.0, p))


@F.pandas_udf(T.DoubleType())
def two_sided_normal_p_udf(z: pd.Series) -> pd.Series:
    return z.map(lambda v: None if pd.isna(v) else two_sided_normal_p(float(v))).astype("float64")


@F.pandas_udf(T.DoubleType())
def chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    out = [None if pd.isna(a) or pd.isna(b) else chi2_sf(float(a), int(b)) for a, b in zip(x, dof)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def ks_p_value_udf(d: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
    out = [None if pd.isna(a) else ks_p_value(float(a), int(b), int(c)) for a, b, c in zip(d, n, m)]
    return pd.Series(out, dtype="float64")


# Coefficients of Wichura's algorithm AS241 (PPND16) for the inverse standard
# normal distribution, highest power first: central region numerator and
# denominator, then the intermediate and far tail regions.
_AS241_A = [2.5090809287301226727e+3, 3.3430575583588128105e+4, 6.7265770927008700853e+4,
            4.5921953931549871457e+4, 1.3731693765509461125e+4, 1.9715909503065514427e+3,
            1.3314166789178437745e+2, 3.3871328727963666080e+0]
_AS241_B = [5.2264952788528545610e+3, 2.8729085735721942674e+4, 3.9307895800092710610e+4,
            2.1213794301586595867e+4, 5.3941960214247511077e+3, 6.8718700749205790830e+2,
            4.2313330701600911252e+1, 1.0]
_AS241_C = [7.74545014278341407640e-4, 2.27238449892691845833e-2, 2.41780725177450611770e-1,
            1.27045825245236838258e+0, 3.64784832476320460504e+0, 5.76949722146069140550e+0,
            4.63033784615654529590e+0, 1.42343711074968357734e+0]
_AS241_D = [1.05075007164441684324e-9, 5.47593808499534494600e-4, 1.51986665636164571966e-2,
            1.48103976427480074590e-1, 6.89767334985100004550e-1, 1.67638483018380384940e+0,
            2.05319162663775882187e+0, 1.0]
_AS241_E = [2.01033439929228813265e-7, 2.71155556874348757815e-5, 1.24266094738807843860e-3,
            2.65321895265761230930e-2, 2.96560571828504891230e-1, 1.78482653991729133580e+0,
            5.46378491116411436990e+0, 6.65790464350110377720e+0]
_AS241_F = [2.04426310338993978564e-15, 1.42151175831644588870e-7, 1.84631831751005468180e-5,
            7.86869131145613259100e-4, 1.48753612908506148525e-2, 1.36929880922735805310e-1,
            5.99832206555887937690e-1, 1.0]


def inverse_normal(p: Column) -> Column:
    """Inverse of the standard normal distribution function, for 0 < p < 1."""
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * horner(r_c, _AS241_A) / horner(r_c, _AS241_B)
    r_t = F.sqrt(-F.log(F.when(q <= 0, p).otherwise(F.lit(1.0) - p)))
    near = horner(r_t - F.lit(1.6), _AS241_C) / horner(r_t - F.lit(1.6), _AS241_D)
    far = horner(r_t - F.lit(5.0), _AS241_E) / horner(r_t - F.lit(5.0), _AS241_F)
    tail = F.when(r_t <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(tail)
