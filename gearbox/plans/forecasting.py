"""Monthly claim-count series per model: decomposition, autocorrelation, tests and forecasts.

The series (one row per model and month, empty months 0) are built by
aggregating claims first; the ordered steps then use lag/lead windows over
months, and the model fits run per model in ``applyInPandas``.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearbox.functions import distributions as dist
from gearbox.operators import timeseries as ts
from gearbox.operators.arima import Order, fit_arima, forecast_arima
from gearbox.plans.common import monthly_model_series

SEASON = 12


def _series(spark, base_dir) -> DataFrame:
    s = monthly_model_series(spark, base_dir)
    w = Window.partitionBy("mdl_nm").orderBy("month")
    return s.withColumn("t", (F.row_number().over(w) - 1).cast("int"))


def monthly_claims_decompose(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _series(spark, base_dir)
    w = Window.partitionBy("mdl_nm").orderBy("t")
    lag6, lead6 = F.lag("y", 6).over(w), F.lead("y", 6).over(w)
    inner = sum((F.lag("y", k).over(w) if k > 0 else (F.lead("y", -k).over(w) if k < 0 else F.col("y"))) for k in range(-5, 6))
    trend = (0.5 * lag6 + inner + 0.5 * lead6) / 12.0
    s = s.withColumn("trend", trend.cast("double")).withColumn("pos", F.month("month"))
    per_pos = s.where(F.col("trend").isNotNull()).groupBy("mdl_nm", "pos").agg(F.avg(F.col("y") - F.col("trend")).alias("_raw"))
    per_pos = per_pos.withColumn("seasonal", F.col("_raw") - F.avg("_raw").over(Window.partitionBy("mdl_nm")))
    out = s.join(per_pos.select("mdl_nm", "pos", "seasonal"), on=["mdl_nm", "pos"], how="left")
    return out.select("mdl_nm", "month", "y", "trend", "seasonal",
                      (F.col("y") - F.col("trend") - F.col("seasonal")).alias("resid"))


def _autocorr(s: DataFrame, col: str, lags: int, out_prefix: str = "r") -> DataFrame:
    """Per model: n, and r_k = sum (x_t - m)(x_{t+k} - m) / sum (x_t - m)^2 for k = 1..lags."""
    w = Window.partitionBy("mdl_nm").orderBy("t")
    m = F.avg(col).over(Window.partitionBy("mdl_nm"))
    d = s.withColumn("_d", F.col(col) - m)
    d = d.select("mdl_nm", "_d", *[(F.col("_d") * F.lead("_d", k).over(w)).alias(f"_p{k}") for k in range(1, lags + 1)])
    agg = d.groupBy("mdl_nm").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_d") * F.col("_d")).alias("_den"),
        *[F.sum(f"_p{k}").alias(f"_s{k}") for k in range(1, lags + 1)],
    )
    return agg.select("mdl_nm", "n", *[
        F.when((F.col("_den") > 0) & (F.col("n") > k), F.col(f"_s{k}") / F.col("_den")).alias(f"{out_prefix}{k}")
        for k in range(1, lags + 1)
    ])


def monthly_claims_acf(spark: SparkSession, base_dir: str, lags: int = 24) -> DataFrame:
    a = _autocorr(_series(spark, base_dir), "y", lags)
    stack = ", ".join(f"{k}, r{k}" for k in range(1, lags + 1))
    long = a.selectExpr("mdl_nm", "n", f"stack({lags}, {stack}) as (lag, acf)")
    return long.where(F.col("lag") < F.col("n")).select("mdl_nm", F.col("lag").cast("int"), F.col("acf").cast("double"))


def monthly_claims_ljung_box(spark: SparkSession, base_dir: str, lags: int = 12) -> DataFrame:
    s = _series(spark, base_dir)
    w = Window.partitionBy("mdl_nm").orderBy("t")
    e = s.withColumn("e", F.col("y") - F.lag("y").over(w)).where(F.col("e").isNotNull()).drop("t")
    e = e.withColumn("t", (F.row_number().over(w.orderBy("month")) - 1))
    a = _autocorr(e, "e", lags)
    ne = F.col("n").cast("double")
    q = ne * (ne + 2) * sum(F.pow(F.col(f"r{k}"), 2) / (ne - k) for k in range(1, lags + 1))
    dw = e.withColumn("_de", F.col("e") - F.lag("e").over(w)).groupBy("mdl_nm").agg(
        (F.sum(F.col("_de") * F.col("_de")) / F.sum(F.col("e") * F.col("e"))).alias("dw"))
    # a model with a single month has no differences, and still gets its row
    out = s.select("mdl_nm").distinct().join(a, on="mdl_nm", how="left").join(dw, on="mdl_nm", how="left")
    out = out.withColumn("q", F.when(F.col("n") > lags + 1, q))
    return out.select(
        "mdl_nm", F.coalesce("n", F.lit(0)).cast("int").alias("n"), "q", F.when(F.col("n") > lags + 1, dist.chi2_pvalue(F.col("q"), F.lit(lags))).alias("p_value"),
        F.when(F.col("n") > lags + 1, F.col("dw")).alias("dw"),
    )


def claims_forecast_backtest(spark: SparkSession, base_dir: str, holdout: int = 12) -> DataFrame:
    s = _series(spark, base_dir)
    n = F.max("t").over(Window.partitionBy("mdl_nm")) + 1
    w = Window.partitionBy("mdl_nm").orderBy("t")
    s = s.withColumn("n", n).withColumn("season_prev", F.lag("y", SEASON).over(w))
    last_train = s.where(F.col("t") == F.col("n") - holdout - 1).select("mdl_nm", F.col("y").alias("naive"))
    h = s.where((F.col("n") >= 2 * SEASON + 1) & (F.col("t") >= F.col("n") - holdout)).join(last_train, on="mdl_nm")

    def ape(f):
        return F.when(F.col("y") > 0, 100.0 * F.abs(F.col("y") - f) / F.col("y"))

    g = h.groupBy("mdl_nm").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.avg(ape(F.col("naive"))).alias("naive"),
        F.avg(ape(F.col("season_prev"))).alias("seasonal_naive"),
    )
    return g.selectExpr("mdl_nm", "stack(2, 'naive', months, naive, 'seasonal_naive', months, seasonal_naive) as (method, months, mape)")


def claims_poly_trend(spark: SparkSession, base_dir: str, horizon: int = 6) -> DataFrame:
    """Quadratic least squares from power sums (normal equations solved by Cramer's rule)."""
    s = _series(spark, base_dir).withColumn("t", F.col("t").cast("double"))
    t = F.col("t")
    g = s.groupBy("mdl_nm").agg(
        F.count(F.lit(1)).alias("n"), F.max("month").alias("last"),
        *[F.sum(F.pow(t, k)).alias(f"s{k}") for k in range(1, 5)],
        *[F.sum(F.pow(t, k) * F.col("y")).alias(f"b{k}") for k in range(0, 3)],
    ).where(F.col("n") >= 3)
    a = [[F.col("n").cast("double"), F.col("s1"), F.col("s2")], [F.col("s1"), F.col("s2"), F.col("s3")],
         [F.col("s2"), F.col("s3"), F.col("s4")]]
    b = [F.col("b0"), F.col("b1"), F.col("b2")]

    def det(m):
        return (m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1]) - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
                + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0]))

    def swap(col):
        return [[b[r] if c == col else a[r][c] for c in range(3)] for r in range(3)]

    d = det(a)
    g = g.select("mdl_nm", "n", "last", *[(det(swap(i)) / d).alias(f"c{i}") for i in range(3)])
    g = g.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    x = F.col("n") - 1 + F.col("h")
    return g.select(
        "mdl_nm", F.col("h").cast("int"), F.add_months("last", F.col("h")).alias("month"),
        (F.col("c0") + F.col("c1") * x + F.col("c2") * x * x).alias("forecast"), "c0", "c1", "c2",
    )


def claims_seasonal_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _series(spark, base_dir)
    w = Window.partitionBy("mdl_nm").orderBy("t")
    s = s.withColumn("d1", F.col("y") - F.lag("y").over(w)).withColumn("d12", F.col("y") - F.lag("y", SEASON).over(w))
    s = s.withColumn("d1_d12", F.col("d12") - F.lag("d12").over(w))
    first = F.first("y").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    restored = first + F.coalesce(F.sum("d1").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    return s.select("mdl_nm", "month", "y", F.log1p(F.col("y").cast("double")).alias("log_y"), F.col("d1").cast("bigint"),
                    F.col("d12").cast("bigint"), F.col("d1_d12").cast("bigint"), restored.cast("bigint").alias("restored"))


def monthly_claims_adf(spark: SparkSession, base_dir: str) -> DataFrame:
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        y = ts.series_frame(pdf)
        r = ts.adf_statistic(y)
        lags, stat = (r if r else (None, None))
        return pd.DataFrame({"mdl_nm": [pdf["mdl_nm"].iloc[0]], "n": [len(y)], "lags": [lags], "adf_stat": [stat]})

    s = _series(spark, base_dir).select("mdl_nm", "month", "y")
    return s.groupBy("mdl_nm").applyInPandas(fit, schema="mdl_nm string, n int, lags int, adf_stat double")


def claims_holt_winters(spark: SparkSession, base_dir: str, horizon: int = 12) -> DataFrame:
    """Additive Holt-Winters forecasts for the ``horizon`` months after each model's last month."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        r = ts.holt_winters(pdf["y"].to_numpy(float), SEASON, horizon)
        if r is None:
            return pd.DataFrame({"mdl_nm": [], "h": [], "month": [], "forecast": [], "alpha": [], "beta": [], "gamma": []})
        a, b, g, _, fc = r
        last = pd.Timestamp(pdf["month"].iloc[-1])
        months = [(last + pd.DateOffset(months=h + 1)).date() for h in range(horizon)]
        return pd.DataFrame({"mdl_nm": pdf["mdl_nm"].iloc[0], "h": np.arange(1, horizon + 1), "month": months,
                             "forecast": fc, "alpha": a, "beta": b, "gamma": g})

    s = _series(spark, base_dir).select("mdl_nm", "month", "y")
    return s.groupBy("mdl_nm").applyInPandas(
        fit, schema="mdl_nm string, h int, month date, forecast double, alpha double, beta double, gamma double")


def claims_smoothing_forecast(spark: SparkSession, base_dir: str, horizon: int = 3) -> DataFrame:
    """Forecasts of each model's next months by simple and by trend-following smoothing, with the
    weights that would have forecast its past months best; none for under three months."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        y, last, rows = pdf["y"].to_numpy(float), pd.Timestamp(pdf["month"].iloc[-1]), []
        for method in "simple", "holt":
            alpha, beta, sse, level, trend = ts.fit_smoothing(y, method == "holt") if len(y) > 2 else (None,) * 5
            rows += [(pdf["mdl_nm"].iloc[0], method, h, (last + pd.DateOffset(months=h)).date(), alpha, beta, sse,
                      None if level is None else level + h * trend) for h in range(1, horizon + 1)]
        return pd.DataFrame(rows, columns=["mdl_nm", "method", "h", "month", "alpha", "beta", "sse", "forecast"])

    s = _series(spark, base_dir).select("mdl_nm", "month", "y")
    return s.groupBy("mdl_nm").applyInPandas(
        fit, schema="mdl_nm string, method string, h int, month date, alpha double, beta double, sse double, forecast double")


# Candidate orders (p, d, q, P, D, Q) of the order selection.
ORDER_GRID = [Order(*o) for o in product(range(3), range(2), range(2), range(2), range(2), range(2))]


def claims_order_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """AIC of every candidate ARIMA order per model, with the lowest flagged.

    All orders of a model are judged by the same months, those after the first ``skipped`` ones,
    which the largest order needs as a start.  A shorter series keeps a year to be judged by, and
    orders that need more months before it are left out, as are fits that break down; a
    model without any fit has one row without an order.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        y, rows = ts.series_frame(pdf), []
        fitting = [o for o in ORDER_GRID if o.reach(SEASON) <= len(y) - SEASON]
        skipped = max((o.reach(SEASON) for o in fitting), default=0)
        for order in fitting:
            r = fit_arima(y, order, SEASON, skipped)
            if r is not None:
                rows.append((pdf["mdl_nm"].iloc[0], *order, r.aic, r.n_obs, skipped))
        return pd.DataFrame(rows or [(pdf["mdl_nm"].iloc[0], *[None] * 9)], columns=names)

    schema = "mdl_nm string, p int, d int, q int, seasonal_p int, seasonal_d int, seasonal_q int, aic double, n_obs int, skipped int"
    names = [c.split()[0] for c in schema.split(", ")]
    # The series are small but take long, so they are kept from being merged into a task.
    series = _series(spark, base_dir).select("mdl_nm", "month", "y").repartition(spark.sparkContext.defaultParallelism, "mdl_nm")
    fits = series.groupBy("mdl_nm").applyInPandas(fit, schema=schema)
    w = Window.partitionBy("mdl_nm").orderBy("aic", *names[1:7])
    rank = F.when(F.col("aic").isNotNull(), F.row_number().over(w)).cast("int")
    return fits.withColumn("rank", rank).withColumn("chosen", F.coalesce(F.col("rank") == 1, F.lit(False)))


def claims_sarima(spark: SparkSession, base_dir: str, order: Order = Order(0, 1, 1, 0, 1, 1), horizon: int = 12, level: float = 0.95) -> DataFrame:
    """Seasonal ARIMA forecasts with normal prediction intervals for the months after each
    model's last month; a series too short for the order has months without a forecast."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        y, last = ts.series_frame(pdf), pd.Timestamp(pdf["month"].max())
        r = fit_arima(y, order, SEASON)
        found = [(None,) * 3] * horizon if r is None else forecast_arima(y, r, horizon, SEASON, level)
        rows = [(pdf["mdl_nm"].iloc[0], h, (last + pd.DateOffset(months=h)).date(), *f, r and r.sigma2, r and r.aic) for h, f in enumerate(found, 1)]
        return pd.DataFrame(rows, columns=["mdl_nm", "h", "month", "forecast", "lo", "hi", "sigma2", "aic"])

    s = _series(spark, base_dir).select("mdl_nm", "month", "y")
    return s.groupBy("mdl_nm").applyInPandas(
        fit, schema="mdl_nm string, h int, month date, forecast double, lo double, hi double, sigma2 double, aic double")


def monthly_claims_pacf(spark: SparkSession, base_dir: str, lags: int = 24) -> DataFrame:
    """Partial autocorrelation per model from its autocorrelations (Durbin-Levinson on the
    per-model row of lags, a bounded computation)."""
    acf = monthly_claims_acf(spark, base_dir, lags)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        p = ts.pacf_from_acf(pdf["acf"].to_numpy(float))
        return pd.DataFrame({"mdl_nm": pdf["mdl_nm"].iloc[0], "lag": pdf["lag"].to_numpy(), "pacf": p})

    return acf.groupBy("mdl_nm").applyInPandas(fit, schema="mdl_nm string, lag int, pacf double")


def monthly_claims_stl(spark: SparkSession, base_dir: str) -> DataFrame:
    """LOESS-based seasonal-trend decomposition of each model's monthly claim counts
    (period 12); one row per model and month with trend, seasonal and remainder."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        y = pdf["y"].to_numpy(float)
        if len(y) < 2 * SEASON:
            return pd.DataFrame({"mdl_nm": [], "month": [], "y": [], "trend": [], "seasonal": [], "remainder": []})
        tr, se, re_ = ts.stl(y, SEASON)
        return pd.DataFrame({"mdl_nm": pdf["mdl_nm"].to_numpy(), "month": pdf["month"].to_numpy(), "y": pdf["y"].to_numpy(),
                             "trend": tr, "seasonal": se, "remainder": re_})

    s = _series(spark, base_dir).select("mdl_nm", "month", "y")
    return s.groupBy("mdl_nm").applyInPandas(
        fit, schema="mdl_nm string, month date, y bigint, trend double, seasonal double, remainder double")
