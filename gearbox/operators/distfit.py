"""Distribution fits per group from sufficient statistics (one aggregation, then a few
Newton steps on the aggregated rows)."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _digamma(x: float) -> float:
    r = 0.0
    while x < 6:
        r -= 1 / x
        x += 1
    f = 1 / (x * x)
    return r + math.log(x) - 0.5 / x - f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))


def _trigamma(x: float) -> float:
    r = 0.0
    while x < 6:
        r += 1 / (x * x)
        x += 1
    f = 1 / (x * x)
    return r + 1 / x + f / 2 + f / x * (1 / 6 - f * (1 / 30 - f * (1 / 42 - f / 30)))


def gamma_shape(s: float) -> float | None:
    """Shape k solving ln k - digamma(k) = s (s = ln mean - mean ln x > 0), by Newton steps
    from the closed-form starting value."""
    if s is None or not s > 0:
        return None
    k = (3 - s + math.sqrt((s - 3) ** 2 + 24 * s)) / (12 * s)
    for _ in range(50):
        g = math.log(k) - _digamma(k) - s
        d = 1 / k - _trigamma(k)
        nk = k - g / d
        if nk <= 0:
            nk = k / 2
        if abs(nk - k) < 1e-12 * k:
            return nk
        k = nk
    return k


@pandas_udf(T.DoubleType())
def _gamma_shape_udf(s: pd.Series) -> pd.Series:
    return pd.Series([None if v is None or pd.isna(v) else gamma_shape(float(v)) for v in s], dtype="float64")


def fit_distribution(df: DataFrame, col: str, by=None) -> DataFrame:
    """Normal (mean, sample std), Rayleigh (sigma) and gamma (shape, scale) maximum
    likelihood fits with location fixed at 0; gamma and Rayleigh use positive values only."""
    keys = [] if by is None else ([by] if isinstance(by, str) else list(by))
    x = F.col(col).cast("double")
    pos = F.when(x > 0, x)
    g = df.groupBy(*keys).agg(
        F.count(x).alias("n"), F.avg(x).alias("normal_mean"), F.stddev_samp(x).alias("normal_std"),
        F.count(pos).alias("_np"), F.avg(pos).alias("_mp"), F.avg(F.log(pos)).alias("_ml"), F.avg(pos * pos).alias("_m2"),
    )
    g = g.withColumn("rayleigh_sigma", F.sqrt(F.col("_m2") / 2))
    g = g.withColumn("gamma_shape", _gamma_shape_udf(F.log("_mp") - F.col("_ml")))
    g = g.withColumn("gamma_scale", F.col("_mp") / F.col("gamma_shape"))
    return g.drop("_np", "_mp", "_ml", "_m2")


def beta_params(mean_log: float, mean_log1m: float, m: float, v: float):
    """Beta (a, b) maximising the likelihood given E[ln x], E[ln(1-x)]; Newton steps from the
    method-of-moments start (mean ``m``, variance ``v``)."""
    if v <= 0 or not 0 < m < 1:
        return None, None
    common = m * (1 - m) / v - 1
    a, b = max(m * common, 1e-3), max((1 - m) * common, 1e-3)
    for _ in range(100):
        g1 = _digamma(a) - _digamma(a + b) - mean_log
        g2 = _digamma(b) - _digamma(a + b) - mean_log1m
        tab = _trigamma(a + b)
        j11, j12, j22 = _trigamma(a) - tab, -tab, _trigamma(b) - tab
        det = j11 * j22 - j12 * j12
        da = (j22 * g1 - j12 * g2) / det
        db = (-j12 * g1 + j11 * g2) / det
        na, nb = a - da, b - db
        if na <= 0 or nb <= 0:
            na, nb = a / 2 if na <= 0 else na, b / 2 if nb <= 0 else nb
        if abs(na - a) < 1e-12 * a and abs(nb - b) < 1e-12 * b:
            return na, nb
        a, b = na, nb
    return a, b


_BETA = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType())])


@pandas_udf(_BETA)
def _beta_udf(ml: pd.Series, ml1: pd.Series, m: pd.Series, v: pd.Series) -> pd.DataFrame:
    rows = [beta_params(*map(float, r)) if not any(pd.isna(x) for x in r) else (None, None) for r in zip(ml, ml1, m, v)]
    return pd.DataFrame(rows, columns=["a", "b"])


def fit_beta(df: DataFrame, col: str, by=None) -> DataFrame:
    """Beta maximum-likelihood fit of values strictly between 0 and 1, per group."""
    keys = [] if by is None else ([by] if isinstance(by, str) else list(by))
    x = F.when((F.col(col) > 0) & (F.col(col) < 1), F.col(col).cast("double"))
    g = df.groupBy(*keys).agg(F.count(x).alias("n"), F.avg(F.log(x)).alias("_l"), F.avg(F.log(1 - x)).alias("_l1"),
                              F.avg(x).alias("_m"), F.var_pop(x).alias("_v"))
    g = g.withColumn("_p", _beta_udf("_l", "_l1", "_m", "_v"))
    return g.select(*keys, "n", F.col("_p.a").alias("beta_a"), F.col("_p.b").alias("beta_b"))
