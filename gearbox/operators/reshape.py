"""Reshaping: melt, checked pivot, pivot tables, crosstabs with margins, nested flattening."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long (``unpivot``); value columns must share a type."""
    return df.unpivot(list(ids), list(values), var, value)


def pivot(df: DataFrame, index: Sequence[str], column: str, value: str, levels: Sequence | None = None) -> DataFrame:
    """Long to wide; a duplicate (index, column) cell is an error, as in a strict pivot.
    Passing ``levels`` avoids the extra job that discovers them."""
    dup = df.groupBy(*index, column).count().where("count > 1").limit(1).count()
    if dup:
        raise ValueError("pivot: duplicate entries for some index and column")
    g = df.groupBy(*index)
    g = g.pivot(column, list(levels)) if levels is not None else g.pivot(column)
    return g.agg(F.first(value))


def pivot_table(df: DataFrame, index: Sequence[str], column: str, values: str, fn: str = "mean",
                levels: Sequence | None = None, fill=None) -> DataFrame:
    """Aggregating pivot (mean by default) with an optional fill for empty cells."""
    agg = {"mean": F.avg, "sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "median": F.median}[fn]
    g = df.groupBy(*index)
    g = g.pivot(column, list(levels)) if levels is not None else g.pivot(column)
    out = g.agg(agg(values))
    return out.fillna(fill) if fill is not None else out


def crosstab(df: DataFrame, row: str, col: str, margins: bool = True, label: str = "All") -> DataFrame:
    """Long crosstab ``(row, col, n, row_share, col_share, share)`` with ``All`` margins from one ``cube``."""
    g = df.cube(row, col).agg(F.count(F.lit(1)).alias("n"), F.grouping(row).alias("_gr"), F.grouping(col).alias("_gc"))
    g = g.select(F.when(F.col("_gr") == 1, F.lit(label)).otherwise(F.col(row).cast("string")).alias(row),
                 F.when(F.col("_gc") == 1, F.lit(label)).otherwise(F.col(col).cast("string")).alias(col), "n", "_gr", "_gc")
    rt = g.where(F.col("_gc") == 1).select(row, F.col("n").alias("_rt"))
    ct = g.where(F.col("_gr") == 1).select(col, F.col("n").alias("_ct"))
    tot = g.where((F.col("_gr") == 1) & (F.col("_gc") == 1)).select(F.col("n").alias("_t"))
    j = g.join(rt, on=row, how="left").join(ct, on=col, how="left").crossJoin(F.broadcast(tot))
    if not margins:
        j = j.where((F.col("_gr") == 0) & (F.col("_gc") == 0))
    return j.select(row, col, "n", (F.col("n") / F.col("_rt")).alias("row_share"), (F.col("n") / F.col("_ct")).alias("col_share"),
                    (F.col("n") / F.col("_t")).alias("share"))


def split_explode(df: DataFrame, col: str, sep: str, out: str | None = None, position: bool = False) -> DataFrame:
    """A delimited field to one row per trimmed, non-empty item (optionally with its position)."""
    items = F.filter(F.transform(F.split(F.col(col), sep), lambda s: F.trim(s)), lambda s: s != "")
    others = [c for c in df.columns if c != col]
    if position:
        return df.select(*others, F.posexplode(items).alias("pos", out or col))
    return df.select(*others, F.explode(items).alias(out or col))


def flatten(df: DataFrame, sep: str = "_", explode_arrays: bool = True) -> DataFrame:
    """Struct fields to columns (recursively); arrays of structs are exploded, so sibling
    arrays multiply and an empty or NULL array drops the row."""
    while True:
        fields = df.schema.fields
        arr = next((f for f in fields if isinstance(f.dataType, T.ArrayType) and explode_arrays), None)
        st = next((f for f in fields if isinstance(f.dataType, T.StructType)), None)
        if st is not None:
            cols = [F.col(f"`{f.name}`") for f in fields if f.name != st.name]
            cols += [F.col(f"`{st.name}`.`{s.name}`").alias(f"{st.name}{sep}{s.name}") for s in st.dataType.fields]
            df = df.select(*cols)
            continue
        if arr is not None:
            df = df.withColumn(arr.name, F.explode(F.col(f"`{arr.name}`")))
            continue
        return df


def transpose(df: DataFrame, index: str) -> DataFrame:
    """Swap axes of a bounded result (the rows become columns)."""
    return df.transpose(F.col(index))


def date_columns_to_series(df: DataFrame, keys: Sequence[str], formats: Sequence[str] = ("M/d/yy", "M/d/yyyy")) -> DataFrame:
    """One column per date (names in the given formats) to a long ``(keys, date, value)`` series, summed."""
    value_cols = [c for c in df.columns if c not in keys]
    long = df.unpivot(list(keys), value_cols, "_name", "value")
    parsed = F.coalesce(*[F.try_to_timestamp(F.col("_name"), F.lit(f)) for f in formats])
    return long.withColumn("date", F.to_date(parsed)).where(F.col("date").isNotNull()).groupBy(*keys, "date").agg(F.sum("value").alias("value"))
