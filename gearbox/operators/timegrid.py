"""Calendar grids: resampling with empty bins, filling absent periods, as-of values on a grid."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEP = {"hour": "interval 1 hour", "day": "interval 1 day", "week": "interval 1 week",
         "month": "interval 1 month", "quarter": "interval 3 months", "year": "interval 1 year"}


def _bin(col: str, freq: str) -> Column:
    if freq in ("hour", "day", "week"):
        return F.date_trunc(freq, F.col(col))
    return F.trunc(F.to_date(F.col(col)), freq).cast("timestamp")


def resample(df: DataFrame, by: Sequence[str], ts: str, freq: str, aggs: Mapping[str, Column], label: str = "end") -> DataFrame:
    """Aggregate into calendar bins per key; every bin from the key's first to last is
    emitted (empty ones with NULL aggregates).  Month, quarter and year bins are labelled
    by their last day by default."""
    keys = list(by)
    g = df.groupBy(*keys, _bin(ts, freq).alias("_bin")).agg(*[v.alias(k) for k, v in aggs.items()])
    span = g.groupBy(*keys).agg(F.min("_bin").alias("_lo"), F.max("_bin").alias("_hi"))
    grid = span.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr(_STEP[freq]))).alias("_bin"))
    out = grid.join(g, on=keys + ["_bin"], how="left")
    if label == "end" and freq in ("month", "quarter", "year"):
        months = {"month": 1, "quarter": 3, "year": 12}[freq]
        out = out.withColumn("period", F.date_sub(F.add_months(F.to_date("_bin"), months), 1))
    else:
        out = out.withColumn("period", F.col("_bin"))
    return out.drop("_bin")


def fill_missing_dates(df: DataFrame, by: Sequence[str], ts: str, freq: str = "day", fill: Mapping | None = None) -> DataFrame:
    """Add absent periods between each key's first and last date, with optional fill values."""
    keys = list(by)
    span = df.groupBy(*keys).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    grid = span.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr(_STEP[freq]))).alias(ts))
    out = grid.join(df, on=keys + [ts], how="left")
    return out.fillna(dict(fill)) if fill else out


def as_of(df: DataFrame, by: Sequence[str], ts: str, value: str, grid: DataFrame, grid_ts: str = "grid_ts") -> DataFrame:
    """Value known at each grid time: the latest row at or before it, per key.

    Rows and grid points are unioned and the value is carried forward with a
    running ``last(ignorenulls)`` - a sort per key instead of a range join."""
    keys = list(by)
    pts = df.select(*keys, F.col(ts).alias("_t"), F.lit(0).alias("_grid"), F.struct(F.col(ts).alias("ts"), F.col(value).alias("v")).alias("_obs"))
    g = grid.select(*keys, F.col(grid_ts).alias("_t"), F.lit(1).alias("_grid"), F.lit(None).cast(pts.schema["_obs"].dataType).alias("_obs"))
    w = Window.partitionBy(*keys).orderBy("_t", "_grid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    u = pts.unionByName(g).withColumn("_last", F.last("_obs", ignorenulls=True).over(w))
    return u.where(F.col("_grid") == 1).select(*keys, F.col("_t").alias(grid_ts), F.col("_last.v").alias(value),
                                               F.col("_last.ts").alias(f"{ts}_known"))
