"""Life-data operators: adjusted and median ranks, Weibull fits, Kaplan-Meier, Crow-AMSAA.

Order-dependent quantities are computed from per-(group, time) counts, so the
only ordered window runs over the *distinct times* of a group rather than its
units: a cohort holding millions of vehicles but a few thousand distinct ages
stays a small partition.

Johnson's adjusted rank ``A = (R * A_prev + n + 1) / (R + 1)`` has the closed
form ``A = (n + 1) * (1 - P)`` with ``P`` the product of ``R / (R + 1)`` over the
failures so far.  Within one tie group of ``f`` failures starting after ``b``
units that product telescopes to ``(n - b - f + 1) / (n - b + 1)``, so ``log P``
is a running sum over distinct times.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _by(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def tie_groups(units: DataFrame, by, time: str = "time", failed: str = "failed") -> DataFrame:
    """Per group and distinct time: failures ``nf``, suspensions ``ns``, units before
    ``before``, group size ``n`` and ``logp0``, the log of P just before this time."""
    keys = _by(by)
    agg = units.groupBy(*keys, time).agg(
        F.count_if(F.col(failed)).alias("nf"), F.count_if(~F.col(failed)).alias("ns")
    )
    w = Window.partitionBy(*keys).orderBy(time)
    prev = w.rowsBetween(Window.unboundedPreceding, -1)
    agg = agg.withColumn("before", F.coalesce(F.sum(F.col("nf") + F.col("ns")).over(prev), F.lit(0)))
    agg = agg.withColumn("n", F.sum(F.col("nf") + F.col("ns")).over(Window.partitionBy(*keys)))
    rem = F.col("n") - F.col("before")
    step = F.when(F.col("nf") > 0, F.log((rem - F.col("nf") + 1) / (rem + 1))).otherwise(F.lit(0.0))
    return agg.withColumn("_step", step).withColumn(
        "logp0", F.coalesce(F.sum("_step").over(prev), F.lit(0.0))
    ).drop("_step")


def _adjusted(k, before, n, logp0):
    """Adjusted rank of the k-th failure (1-based) of a tie group."""
    rem = n - before
    return (n + 1) * (1 - F.exp(logp0) * (rem - k + 1) / (rem + 1))


def adjusted_ranks(units: DataFrame, by, time: str, failed: str, uid: str) -> DataFrame:
    """Per unit: position, reverse rank, Johnson adjusted rank and Bernard median rank.

    Units are ordered by time, failures first at equal times, then ``uid``.
    Suspended units get NULL ranks.
    """
    keys = _by(by)
    groups = tie_groups(units, keys, time, failed)
    within = Window.partitionBy(*keys, time, failed).orderBy(uid)
    u = units.join(groups, on=keys + [time]).withColumn("_k", F.row_number().over(within))
    pos = F.col("before") + F.when(F.col(failed), F.col("_k")).otherwise(F.col("nf") + F.col("_k"))
    u = u.withColumn("position", pos.cast("int")).withColumn("reverse_rank", (F.col("n") - pos + 1).cast("int"))
    a = _adjusted(F.col("_k"), F.col("before"), F.col("n"), F.col("logp0"))
    u = u.withColumn("adjusted_rank", F.when(F.col(failed), a))
    return u.withColumn("median_rank", (F.col("adjusted_rank") - 0.3) / (F.col("n") + 0.4)).drop(
        "_k", "nf", "ns", "before", "logp0"
    )


def failure_points(groups: DataFrame, by, time: str = "time") -> DataFrame:
    """One row per failure with its adjusted rank, median rank F and Weibull-paper coordinates."""
    keys = _by(by)
    g = groups.where(F.col("nf") > 0)
    pts = g.select(*keys, time, "before", "n", "logp0", F.explode(F.sequence(F.lit(1), F.col("nf"))).alias("k"))
    a = _adjusted(F.col("k"), F.col("before"), F.col("n"), F.col("logp0"))
    pts = pts.withColumn("adjusted_rank", a).withColumn("F", (F.col("adjusted_rank") - 0.3) / (F.col("n") + 0.4))
    return pts.withColumn("x", F.log(-F.log(1 - F.col("F")))).withColumn("y", F.log(F.col(time).cast("double")))


def weibull_rank_regression(units: DataFrame, by, time: str = "time", failed: str = "failed") -> DataFrame:
    """Per group: ``n_units``, ``n_failures``, shape = 1 / slope and scale = exp(intercept)
    of ``ln t`` regressed on ``ln(-ln(1 - F))``; NULL with under two distinct failure times."""
    keys = _by(by)
    groups = tie_groups(units, keys, time, failed)
    sizes = groups.groupBy(*keys).agg(
        F.sum(F.col("nf") + F.col("ns")).cast("bigint").alias("n_units"),
        F.sum("nf").cast("bigint").alias("n_failures"),
        F.count_if(F.col("nf") > 0).alias("_times"),
    )
    fit = failure_points(groups, keys, time).groupBy(*keys).agg(
        F.regr_slope("y", "x").alias("_b"), F.regr_intercept("y", "x").alias("_a")
    )
    out = sizes.join(fit, on=keys, how="left")
    ok = F.col("_times") >= 2
    return out.select(
        *keys, "n_units", "n_failures",
        F.when(ok, 1 / F.col("_b")).cast("double").alias("shape"),
        F.when(ok, F.exp(F.col("_a"))).cast("double").alias("scale"),
    )


def median_ranks(units: DataFrame, by, time: str, failed: str, uid: str) -> DataFrame:
    """Bernard's ``(i - 0.3) / (n + 0.4)`` over failures only; ties get consecutive ranks."""
    keys = _by(by)
    f = units.where(F.col(failed))
    counts = f.groupBy(*keys, time).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(time)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    counts = counts.withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    within = Window.partitionBy(*keys, time).orderBy(uid)
    j = f.join(counts, on=keys + [time]).withColumn("rank", (F.col("_before") + F.row_number().over(within)).cast("int"))
    return j.withColumn("median_rank", (F.col("rank") - 0.3) / (F.col("_n") + 0.4)).drop("_c", "_before", "_n")


def kaplan_meier(units: DataFrame, by, time: str = "time", failed: str = "failed") -> DataFrame:
    """Survival ``prod(1 - d / n)`` and hazard ``-ln S`` at each failure time.

    The product is a running sum of logs; a factor of zero (everyone at risk
    fails) is counted separately and makes the survival exactly zero after it.
    """
    keys = _by(by)
    g = tie_groups(units, keys, time, failed).where(F.col("nf") > 0)
    g = g.withColumn("at_risk", (F.col("n") - F.col("before")).cast("bigint"))
    frac = 1 - F.col("nf") / F.col("at_risk")
    w = Window.partitionBy(*keys).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = g.withColumn("_zero", F.sum(F.when(frac <= 0, 1).otherwise(0)).over(w)).withColumn(
        "_logs", F.sum(F.when(frac > 0, F.log(frac)).otherwise(0.0)).over(w)
    )
    surv = F.when(F.col("_zero") > 0, F.lit(0.0)).otherwise(F.exp("_logs"))
    return g.select(
        *keys, F.col(time).alias(time), "at_risk", F.col("nf").cast("bigint").alias("failed"),
        surv.alias("survival"),
        F.when(F.col("_zero") > 0, F.lit(None)).otherwise(-F.col("_logs")).cast("double").alias("cum_hazard"),
    )


_MLE_SCHEMA = "converged boolean, shape double, scale double"


def _mle_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Censored Weibull MLE for one group from its distinct-time counts.

    Solves the profile equation ``sum w t^k ln t / sum w t^k - 1/k - mean_fail(ln t) = 0``
    by Newton steps guarded with bisection; times are scaled by their maximum.
    """
    keys = [c for c in pdf.columns if c not in ("t", "n_all", "n_fail")]
    out = {k: [pdf[k].iloc[0]] for k in keys}
    t = pdf["t"].to_numpy(float)
    wa = pdf["n_all"].to_numpy(float)
    wf = pdf["n_fail"].to_numpy(float)
    r = wf.sum()
    if (wf > 0).sum() < 2:
        out.update(converged=[False], shape=[None], scale=[None])
        return pd.DataFrame(out)
    tmax = t.max()
    lt = np.log(t / tmax)
    mean_fail = (wf * lt).sum() / r

    def g(k):
        e = wa * np.exp(k * lt)
        s0, s1, s2 = e.sum(), (e * lt).sum(), (e * lt * lt).sum()
        val = s1 / s0 - 1.0 / k - mean_fail
        der = (s2 * s0 - s1 * s1) / (s0 * s0) + 1.0 / (k * k)
        return val, der

    lo, hi = 1e-6, 1.0
    while g(hi)[0] < 0 and hi < 1e6:
        hi *= 2.0
    k, conv = 1.0, False
    k = min(max(k, lo), hi)
    for _ in range(200):
        val, der = g(k)
        if val > 0:
            hi = k
        else:
            lo = k
        nk = k - val / der if der > 0 else (lo + hi) / 2
        if not (lo < nk < hi):
            nk = (lo + hi) / 2
        if abs(nk - k) <= 1e-10 * max(1.0, abs(nk)):
            k, conv = nk, True
            break
        k = nk
    conv = conv or (hi - lo) <= 1e-6 * k
    scale = tmax * ((wa * np.exp(k * lt)).sum() / r) ** (1.0 / k)
    out.update(converged=[bool(conv)], shape=[float(k)], scale=[float(scale)])
    return pd.DataFrame(out)


def weibull_mle(units: DataFrame, by, time: str = "time", failed: str = "failed") -> DataFrame:
    """Right-censored maximum-likelihood Weibull fit per group.

    Units are first reduced to (group, distinct time) counts by a partial
    aggregate; the Newton solve then runs per group in ``applyInPandas`` on
    those counts only.
    """
    keys = _by(by)
    counts = units.groupBy(*keys, F.col(time).cast("double").alias("t")).agg(
        F.count(F.lit(1)).cast("double").alias("n_all"), F.count_if(F.col(failed)).cast("double").alias("n_fail")
    )
    key_fields = [f for f in counts.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + list(T._parse_datatype_string(_MLE_SCHEMA).fields))
    fit = counts.groupBy(*keys).applyInPandas(_mle_group, schema=schema)
    sizes = units.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_units"), F.count_if(F.col(failed)).cast("bigint").alias("n_failures")
    )
    return sizes.join(fit, on=keys).select(*keys, "n_units", "n_failures", "shape", "scale", "converged")


def weibull_probability(shape, scale, age) -> "F.Column":
    """Failure probability ``1 - exp(-(t / scale) ^ shape)``."""
    return 1 - F.exp(-F.pow(age / scale, shape))


def weibull_b_life(shape, scale, p: float = 0.10) -> "F.Column":
    """Age by which a share ``p`` has failed (B10 for ``p = 0.10``)."""
    return scale * F.pow(-F.log(F.lit(1 - p)), 1 / shape)


def crow_amsaa(events: DataFrame, by, t: str = "t", horizon: float = 5479.0) -> DataFrame:
    """Reliability growth ``N(t) = lambda * t ^ beta`` on log-log axes, per group.

    Events are counted per distinct time first; the cumulative count is a
    running sum over those distinct times.
    """
    keys = _by(by)
    c = events.groupBy(*keys, t).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(t).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = c.withColumn("_N", F.sum("_c").over(w))
    fit = c.groupBy(*keys).agg(
        F.sum("_c").cast("bigint").alias("n_events"),
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.regr_slope(F.log("_N"), F.log(F.col(t).cast("double"))).alias("_b"),
        F.regr_intercept(F.log("_N"), F.log(F.col(t).cast("double"))).alias("_a"),
    )
    ok = F.col("n_points") >= 2
    return fit.select(
        *keys, "n_events", "n_points",
        F.when(ok, F.col("_b")).alias("beta"),
        F.when(ok, F.exp("_a")).alias("lambda"),
        F.when(ok, F.exp("_a") * F.pow(F.lit(horizon), F.col("_b"))).alias("forecast_n"),
    )


def control_chart(daily: DataFrame, by, order: str, x: str = "x", width: float = 3.0) -> DataFrame:
    """Individuals chart: moving range, centre line and limits at ``centre -/+ width``."""
    keys = _by(by)
    w = Window.partitionBy(*keys).orderBy(order)
    d = daily.withColumn("moving_range", F.abs(F.col(x) - F.lag(x).over(w)))
    d = d.withColumn("centre", F.avg(x).over(Window.partitionBy(*keys)))
    d = d.withColumn("ucl", F.col("centre") + width).withColumn("lcl", F.col("centre") - width)
    return d.withColumn("out_of_control", (F.col(x) > F.col("ucl")) | (F.col(x) < F.col("lcl")))
