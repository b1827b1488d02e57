"""Per-group smoothing and curve fitting run with ``applyInPandas`` on each group's points."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gearbox.operators.timeseries import CURVES, gauss_newton, lowess


def lowess_by(df: DataFrame, by, x: str, y: str, frac: float = 2 / 3) -> DataFrame:
    """LOWESS-smoothed ``y`` per group (one group per task; groups are series of bounded length)."""
    keys = [by] if isinstance(by, str) else list(by)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=[x, y])
        if pdf.empty:
            return pdf.assign(smooth=[])
        return pdf.assign(smooth=lowess(pdf[x].to_numpy(float), pdf[y].to_numpy(float), frac))

    fields = [f for f in df.select(*keys, x, y).schema.fields] + [T.StructField("smooth", T.DoubleType())]
    return df.select(*keys, x, y).groupBy(*keys).applyInPandas(run, schema=T.StructType(fields))


def curve_fit(df: DataFrame, by, x: str, y: str, model: str = "exponential", start=None) -> DataFrame:
    """Non-linear least squares of ``y`` on ``x`` per group for an exponential, power or
    logistic curve; one row per group with parameters, residual sum of squares and a
    convergence flag."""
    keys = [by] if isinstance(by, str) else list(by)
    f, names = CURVES[model]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=[x, y])
        xs, ys = pdf[x].to_numpy(float), pdf[y].to_numpy(float)
        out = {k: [pdf[k].iloc[0]] for k in keys}
        if len(xs) < len(names) + 1:
            out.update({n: [None] for n in names}, sse=[None], converged=[False])
            return pd.DataFrame(out)
        p0 = np.array(start if start is not None else
                      ([max(ys.max(), 1e-9), 1.0, float(np.median(xs))] if model == "logistic" else [max(abs(ys).mean(), 1e-9), 0.1]))
        p, sse, ok = gauss_newton(f, xs, ys, p0)
        out.update({n: [float(v)] for n, v in zip(names, p)}, sse=[sse], converged=[bool(ok)])
        return pd.DataFrame(out)

    key_fields = [f_ for f_ in df.schema.fields if f_.name in keys]
    schema = T.StructType(key_fields + [T.StructField(n, T.DoubleType()) for n in names]
                          + [T.StructField("sse", T.DoubleType()), T.StructField("converged", T.BooleanType())])
    return df.select(*keys, x, y).groupBy(*keys).applyInPandas(run, schema=schema)
