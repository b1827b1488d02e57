"""Statistical tests and estimates over claim amounts, mileages and labour hours.

Test statistics are built from per-group sufficient statistics or from counts
per distinct value; p-values and quantiles are then evaluated on the few
aggregated rows.  Resampling methods (bootstrap, permutation) draw counts per
distinct value in Arrow batches and add the replicate totals up across tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearbox.functions import distributions as dist
from gearbox.operators.joins import broadcast_if_small
from gearbox.operators.window import global_cumsum
from gearbox.plans.common import MAX_MILEAGE, current_claims, model_name, table

GROUP_A, GROUP_B = "MRV", "KTN"


def _cur(spark, base_dir, *cols):
    return current_claims(table(spark, base_dir, "claims").select("clm_sk", "clm_version", *cols))


def factory_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL current claim amounts labelled by the building factory of the vehicle."""
    c = _cur(spark, base_dir, "vin_sk", "claim_amt").where(F.col("claim_amt").isNotNull())
    v = table(spark, base_dir, "vehicles").select("vin_sk", "fctry_cd")
    return c.join(v, on="vin_sk").select(F.col("fctry_cd").alias("g"), F.col("claim_amt").cast("double").alias("x"))


def family_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cur(spark, base_dir, "fail_part_no", "claim_amt").where(F.col("claim_amt").isNotNull())
    cat = broadcast_if_small(table(spark, base_dir, "part_catalog").select(F.col("part_no").alias("fail_part_no"), "part_family"))
    return c.join(cat, on="fail_part_no").select("part_family", F.col("claim_amt").cast("double").alias("x"))


def one_way_anova(values: DataFrame, g: str = "g", x: str = "x") -> DataFrame:
    """One-way ANOVA F from per-group count, mean and population variance (one pass)."""
    grp = values.groupBy(g).agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("m"), F.var_pop(x).alias("v"))
    tot = values.agg(F.avg(x).alias("gm"))
    s = grp.crossJoin(F.broadcast(tot)).agg(
        F.count(F.lit(1)).cast("int").alias("groups"),
        F.sum("n").cast("bigint").alias("n"),
        F.sum(F.col("n") * F.pow(F.col("m") - F.col("gm"), 2)).alias("ssb"),
        F.sum(F.col("n") * F.col("v")).alias("ssw"),
    )
    s = s.withColumn("df_between", (F.col("groups") - 1).cast("int")).withColumn(
        "df_within", (F.col("n") - F.col("groups")).cast("bigint")
    )
    f = F.try_divide(F.try_divide("ssb", "df_between"), F.try_divide("ssw", "df_within"))
    return s.withColumn("f", f).withColumn("p_value", dist.f_pvalue(F.col("f"), F.col("df_between"), F.col("df_within")))


def factory_amount_anova(spark: SparkSession, base_dir: str) -> DataFrame:
    return one_way_anova(factory_amounts(spark, base_dir)).select("groups", "n", "df_between", "df_within", "f", "p_value")


def factory_brown_forsythe(spark: SparkSession, base_dir: str) -> DataFrame:
    vals = factory_amounts(spark, base_dir)
    med = vals.groupBy("g").agg(F.median("x").alias("med"))
    dev = vals.join(broadcast_if_small(med), on="g").select("g", F.abs(F.col("x") - F.col("med")).alias("x"))
    return one_way_anova(dev).select("groups", "n", "f", "p_value")


def factory_welch_t_test(spark: SparkSession, base_dir: str, a: str = GROUP_A, b: str = GROUP_B) -> DataFrame:
    v = factory_amounts(spark, base_dir)
    s = v.agg(
        *[F.count_if(F.col("g") == k).cast("bigint").alias(f"n_{t}") for k, t in ((a, "a"), (b, "b"))],
        *[F.avg(F.when(F.col("g") == k, F.col("x"))).alias(f"mean_{t}") for k, t in ((a, "a"), (b, "b"))],
        *[F.var_samp(F.when(F.col("g") == k, F.col("x"))).alias(f"v_{t}") for k, t in ((a, "a"), (b, "b"))],
    )
    qa, qb = F.col("v_a") / F.col("n_a"), F.col("v_b") / F.col("n_b")
    s = s.withColumn("t", (F.col("mean_a") - F.col("mean_b")) / F.sqrt(qa + qb)).withColumn(
        "df", F.pow(qa + qb, 2) / (F.pow(qa, 2) / (F.col("n_a") - 1) + F.pow(qb, 2) / (F.col("n_b") - 1))
    )
    return s.select("n_a", "n_b", "mean_a", "mean_b", "t", "df", dist.t_pvalue_two_sided(F.col("t"), F.col("df")).alias("p_value"))


def _two_sample_counts(spark, base_dir, a, b) -> DataFrame:
    """Counts per distinct amount for the two samples, with the counts of smaller values."""
    v = factory_amounts(spark, base_dir).where(F.col("g").isin(a, b))
    per = v.groupBy("x").agg(F.count_if(F.col("g") == a).alias("ca"), F.count_if(F.col("g") == b).alias("cb"))
    return global_cumsum(per.withColumn("ct", F.col("ca") + F.col("cb")), "x", ["ca", "cb", "ct"])


def factory_mann_whitney(spark: SparkSession, base_dir: str, a: str = GROUP_A, b: str = GROUP_B) -> DataFrame:
    """U from average ranks per distinct value; tie-corrected normal z, no continuity correction."""
    c = _two_sample_counts(spark, base_dir, a, b)
    avg_rank = F.col("ct_before") + (F.col("ct") + 1) / 2.0
    s = c.agg(
        F.sum("ca").cast("bigint").alias("n_a"), F.sum("cb").cast("bigint").alias("n_b"),
        F.sum(F.col("ca") * avg_rank).alias("ra"),
        F.sum(F.pow(F.col("ct").cast("double"), 3) - F.col("ct")).alias("ties"),
    )
    n = F.col("n_a") + F.col("n_b")
    u = F.col("ra") - F.col("n_a") * (F.col("n_a") + 1) / 2.0
    sd = F.sqrt(F.col("n_a") * F.col("n_b") / 12.0 * ((n + 1) - F.col("ties") / (n * (n - 1))))
    s = s.withColumn("u", u).withColumn("z", (F.col("u") - F.col("n_a") * F.col("n_b") / 2.0) / sd)
    return s.select("n_a", "n_b", "u", "z", dist.normal_pvalue_two_sided(F.col("z")).alias("p_value"))


def factory_ks_test(spark: SparkSession, base_dir: str, a: str = GROUP_A, b: str = GROUP_B) -> DataFrame:
    c = _two_sample_counts(spark, base_dir, a, b)
    tot = c.agg(F.sum("ca").alias("n_a"), F.sum("cb").alias("n_b"))
    j = c.crossJoin(F.broadcast(tot))
    gap = F.abs((F.col("ca_before") + F.col("ca")) / F.col("n_a") - (F.col("cb_before") + F.col("cb")) / F.col("n_b"))
    s = j.agg(F.max(gap).alias("d"), F.first("n_a").cast("bigint").alias("n_a"), F.first("n_b").cast("bigint").alias("n_b"))
    lam = F.col("d") * F.sqrt(F.col("n_a") * F.col("n_b") / (F.col("n_a") + F.col("n_b")))
    return s.select("n_a", "n_b", "d", dist.kolmogorov_pvalue(lam).alias("p_value"))


def symptom_factory_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square of independence; sum of ``o^2 / e`` over observed cells minus N equals
    the sum over the full table, so empty cells never need to be materialised."""
    c = _cur(spark, base_dir, "vin_sk", "symp_class").where(F.col("symp_class").isNotNull())
    v = table(spark, base_dir, "vehicles").select("vin_sk", "fctry_cd")
    cells = c.join(v, on="vin_sk").groupBy("symp_class", "fctry_cd").agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("symp_class").agg(F.sum("o").alias("r"))
    cols = cells.groupBy("fctry_cd").agg(F.sum("o").alias("k"))
    j = cells.join(broadcast_if_small(rows), on="symp_class").join(broadcast_if_small(cols), on="fctry_cd")
    s = j.agg(
        F.sum("o").cast("bigint").alias("n"),
        F.sum(F.col("o") * F.col("o") / (F.col("r") * F.col("k"))).alias("_q"),
        F.count_distinct("symp_class").alias("_nr"),
        F.count_distinct("fctry_cd").alias("_nc"),
    )
    s = s.withColumn("chi2", F.col("_q") * F.col("n") - F.col("n")).withColumn(
        "dof", ((F.col("_nr") - 1) * (F.col("_nc") - 1)).cast("int")
    )
    return s.select("n", "chi2", "dof", dist.chi2_pvalue(F.col("chi2"), F.col("dof")).alias("p_value"))


def _replicate_sums(values: DataFrame, key: str, replicates: int, seed: int, taken: np.ndarray | None = None,
                    buckets: int = 64) -> DataFrame:
    """Per ``key`` and replicate, the resampled total weight and weighted sum.

    ``values`` holds one row per (key, distinct value) with its count ``c``, spread over
    ``buckets`` hash buckets per key.  A copy of a value weighs Poisson(1), or, where
    ``taken`` says how many copies each bucket gives to each replicate, just that many are
    drawn without replacement.  Generators are seeded by key and bucket, so the result does
    not depend on partitioning.
    """
    schema = f"{key} string, b int, sw double, swx double"

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("x", kind="mergesort")
        bucket = int(pdf["_bkt"].iloc[0])
        rng = np.random.default_rng([seed, int(pdf["_h"].iloc[0]) & 0x7FFFFFFF, bucket])
        sw = np.zeros(replicates)
        swx = np.zeros(replicates)
        x = pdf["x"].to_numpy(float)
        c = pdf["c"].to_numpy(np.int64)
        if taken is not None:
            left, rest = taken[:, bucket].copy(), int(c.sum())
            for value, count in zip(x, c.tolist()):
                rest -= count
                w = rng.hypergeometric(count, rest, left)
                left -= w
                sw += w
                swx += w * value
        else:
            step = max(1, 2_000_000 // replicates)
            for i in range(0, len(x), step):
                w = rng.poisson(c[i:i + step, None], size=(len(c[i:i + step]), replicates))
                sw += w.sum(axis=0)
                swx += (w * x[i:i + step, None]).sum(axis=0)
        return pd.DataFrame({key: pdf[key].iloc[0], "b": np.arange(replicates, dtype=np.int32), "sw": sw, "swx": swx})

    prepared = values.withColumn("_h", F.xxhash64(key)).withColumn("_bkt", _bucket(buckets))
    # an explicit partition count: adaptive execution would otherwise merge these few,
    # small-in-bytes but CPU-heavy groups into one or two tasks
    spread = prepared.select(key, "x", "c", "_h", "_bkt").repartition(
        buckets * max(1, values.sparkSession.sparkContext.defaultParallelism // 8), key, "_bkt")
    parts = spread.groupBy(key, "_bkt").applyInPandas(draw, schema=schema)
    return parts.groupBy(key, "b").agg(F.sum("sw").alias("sw"), F.sum("swx").alias("swx"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("x"), F.lit(buckets))


def amount_bootstrap(spark: SparkSession, base_dir: str, replicates: int = 1000, seed: int = 20170630) -> DataFrame:
    """Poisson bootstrap of the mean amount per part family: each distinct amount with
    count ``c`` gets a Poisson(c) weight per replicate."""
    vals = family_amounts(spark, base_dir)
    exact = vals.groupBy("part_family").agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("x").alias("mean"))
    counts = vals.groupBy("part_family", "x").agg(F.count(F.lit(1)).alias("c"))
    reps = _replicate_sums(counts, "part_family", replicates, seed).where(F.col("sw") > 0)
    boot = reps.withColumn("m", F.col("swx") / F.col("sw")).groupBy("part_family").agg(
        F.stddev_samp("m").alias("boot_se"), F.percentile("m", 0.025).alias("lo"), F.percentile("m", 0.975).alias("hi")
    )
    return exact.join(boot, on="part_family").select("part_family", "n", "mean", "boot_se", "lo", "hi")


def factory_permutation_test(spark: SparkSession, base_dir: str, a: str = GROUP_A, b: str = GROUP_B,
                             replicates: int = 10000, seed: int = 20170630) -> DataFrame:
    return permutation_test_values(factory_amounts(spark, base_dir), a, b, replicates, seed)


def permutation_test_values(values: DataFrame, a: str, b: str, replicates: int = 10000, seed: int = 20170630,
                            buckets: int = 64) -> DataFrame:
    """Monte-Carlo permutation test of mean_a - mean_b (one-sided) over ``values(g, x)``.

    Each replicate deals the pooled values anew into groups of the same sizes: the places
    of group a are first split over hash buckets of the values, then drawn inside each
    bucket, so no task holds the pool.  The pool may have up to a billion values.  Without
    values in either group there is no p-value.
    """
    v = values.where(F.col("g").isin(a, b)).where(F.col("x").isNotNull()).withColumn("x", F.col("x").cast("double"))
    counts = v.groupBy("x").agg(F.count_if(F.col("g") == a).alias("ca"), F.count(F.lit(1)).alias("c"))
    per = counts.groupBy(_bucket(buckets).alias("bucket")).agg(
        F.sum("c").alias("n"), F.sum("ca").alias("na"), F.sum(F.col("c") * F.col("x")).alias("t"), F.sum(F.col("ca") * F.col("x")).alias("ta"),
    ).toPandas().sort_values("bucket")
    n, n_a, total, total_a = int(per["n"].sum()), int(per["na"].sum()), float(per["t"].sum()), float(per["ta"].sum())
    n_b = n - n_a
    if not n_a or not n_b:
        return values.sparkSession.createDataFrame([(n_a, n_b, None, None)], "n_a bigint, n_b bigint, observed double, p_value double")
    sizes = np.zeros(buckets, dtype=np.int64)
    sizes[per["bucket"].to_numpy(np.int64)] = per["n"]
    taken = np.random.default_rng(seed).multivariate_hypergeometric(sizes, n_a, size=replicates, method="marginals")
    reps = _replicate_sums(counts.withColumn("pool", F.lit("pool")), "pool", replicates, seed, taken, buckets)
    observed = total_a / n_a - (total - total_a) / n_b
    diff = F.col("swx") / n_a - (total - F.col("swx")) / n_b
    return reps.agg(
        F.lit(n_a).cast("bigint").alias("n_a"), F.lit(n_b).cast("bigint").alias("n_b"), F.lit(observed).alias("observed"),
        F.avg((diff >= observed - 1e-9 * abs(observed)).cast("double")).alias("p_value"),
    )


def mileage_ecdf(spark: SparkSession, base_dir: str, alpha: float = 0.05) -> DataFrame:
    c = _cur(spark, base_dir, "fail_part_no", "ro_mileage").where(
        F.col("ro_mileage").isNotNull() & (F.col("ro_mileage") <= MAX_MILEAGE)
    )
    cat = broadcast_if_small(table(spark, base_dir, "part_catalog").select(F.col("part_no").alias("fail_part_no"), "part_family"))
    per = c.join(cat, on="fail_part_no").groupBy("part_family", F.col("ro_mileage").alias("mileage")).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("part_family").orderBy("mileage").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per = per.withColumn("_cum", F.sum("c").over(w)).withColumn("_n", F.sum("c").over(Window.partitionBy("part_family")))
    ecdf = F.col("_cum") / F.col("_n")
    eps = F.sqrt(F.lit(math.log(2.0 / alpha)) / (2.0 * F.col("_n")))
    return per.select(
        "part_family", F.col("mileage").cast("int"), ecdf.alias("ecdf"),
        F.greatest(ecdf - eps, F.lit(0.0)).alias("lower"), F.least(ecdf + eps, F.lit(1.0)).alias("upper"),
    )


def model_amount_mean_ci(spark: SparkSession, base_dir: str, level: float = 0.95) -> DataFrame:
    c = _cur(spark, base_dir, "vin_sk", "claim_amt").where(F.col("claim_amt").isNotNull())
    v = table(spark, base_dir, "vehicles").select("vin_sk", model_name().alias("mdl_nm"))
    g = c.join(v, on="vin_sk").groupBy("mdl_nm").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(F.col("claim_amt").cast("double")).alias("mean"),
        F.stddev_samp(F.col("claim_amt").cast("double")).alias("sd"),
    )
    ok = F.col("n") >= 2
    g = g.withColumn("se", F.when(ok, F.col("sd") / F.sqrt("n")))
    tq = dist.t_quantile(F.lit(0.5 + level / 2), F.when(ok, F.col("n") - 1))
    g = g.withColumn("_t", tq)
    return g.select("mdl_nm", "n", "mean", "se", (F.col("mean") - F.col("_t") * F.col("se")).alias("lo"),
                    (F.col("mean") + F.col("_t") * F.col("se")).alias("hi"))


def mileage_amount_linregress(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cur(spark, base_dir, "fail_part_no", "ro_mileage", "claim_amt").where(
        F.col("claim_amt").isNotNull() & F.col("ro_mileage").between(0, MAX_MILEAGE)
    )
    cat = broadcast_if_small(table(spark, base_dir, "part_catalog").select(F.col("part_no").alias("fail_part_no"), "part_family"))
    d = c.join(cat, on="fail_part_no").select("part_family", F.col("ro_mileage").cast("double").alias("x"),
                                              F.col("claim_amt").cast("double").alias("y"))
    g = d.groupBy("part_family").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"), F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.corr("x", "y").alias("r"),
    )
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    ssr = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    return g.select(
        "part_family", "n", F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("r")).alias("r"),
        F.when(ok, F.sqrt(F.greatest(ssr, F.lit(0.0)) / (F.col("n") - 2) / F.col("sxx"))).alias("stderr"),
    )


def claim_cost_ols(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS with standard errors via MLlib's normal-equation solver (one distributed pass
    for the Gram matrix); family indicators drop the alphabetically first family."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    c = _cur(spark, base_dir, "fail_part_no", "claim_amt", "labor_hrs", "ro_mileage").where(
        F.col("claim_amt").isNotNull() & F.col("labor_hrs").isNotNull() & F.col("ro_mileage").between(0, MAX_MILEAGE)
    )
    cat = broadcast_if_small(table(spark, base_dir, "part_catalog").select(F.col("part_no").alias("fail_part_no"), "part_family"))
    d = c.join(cat, on="fail_part_no").select(
        F.col("claim_amt").cast("double").alias("y"), "labor_hrs", F.col("ro_mileage").cast("double").alias("ro_mileage"), "part_family"
    )
    fams = sorted(r[0] for r in d.select("part_family").distinct().collect())
    dummies = [f"family_{f}" for f in fams[1:]]
    d = d.select("y", "labor_hrs", "ro_mileage", *[(F.col("part_family") == f).cast("double").alias(f"family_{f}") for f in fams[1:]])
    feats = ["labor_hrs", "ro_mileage"] + dummies
    vec = VectorAssembler(inputCols=feats, outputCol="features").transform(d)
    model = LinearRegression(featuresCol="features", labelCol="y", solver="normal", regParam=0.0,
                             standardization=False, fitIntercept=True).fit(vec)
    sm = model.summary
    n = sm.numInstances
    p = len(feats) + 1
    ssr = sm.meanSquaredError * n
    aic = n * math.log(ssr / n) + 2 * p
    terms = feats + ["intercept"]
    est = list(model.coefficients) + [model.intercept]
    rows = [(t, float(e), float(se), float(tv), float(pv), float(sm.r2), float(aic))
            for t, e, se, tv, pv in zip(terms, est, sm.coefficientStandardErrors, sm.tValues, sm.pValues)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t double, p_value double, r2 double, aic double")


def labor_normality(spark: SparkSession, base_dir: str, run: int = 10_000) -> DataFrame:
    """Shapiro-Wilk W (Royston's weights and p-value) and D'Agostino K-squared of labour hours.

    Order statistics come from counts per distinct value and a distributed
    running count; every position then gets its expected normal score in an
    Arrow batch and the sums are aggregated.  Royston's p-value approximation
    is calibrated for samples up to 5,000 values.
    """
    h = _cur(spark, base_dir, "labor_hrs").where(F.col("labor_hrs").isNotNull()).select(F.col("labor_hrs").alias("x"))
    mom = h.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.var_samp("x").alias("var"),
                F.skewness("x").alias("g1"), F.kurtosis("x").alias("g2"))
    counts = global_cumsum(h.groupBy("x").agg(F.count(F.lit(1)).alias("c")), "x", ["c"])
    # positions are made in runs of bounded length, dealt over all tasks: a few values may hold most rows
    end = F.col("c_before") + F.col("c")
    runs = counts.select("x", end.alias("end"), F.explode(F.sequence(F.col("c_before") + 1, end, F.lit(run).cast("bigint"))).alias("i"))
    runs = runs.repartition("i")
    pos = runs.select("x", F.explode(F.sequence("i", F.least(F.col("end"), F.col("i") + run - 1))).alias("i"))
    pos = pos.crossJoin(F.broadcast(mom.select("n")))
    pos = pos.withColumn("m", dist.normal_quantile((F.col("i") - 0.375) / (F.col("n") + 0.25)))
    agg = pos.agg(
        F.sum(F.col("m") * F.col("m")).alias("mm"), F.sum(F.col("m") * F.col("x")).alias("mx"),
        F.max_by(F.struct("m", "x"), "i").alias("last"), F.min_by(F.struct("m", "x"), "i").alias("first"),
        F.max_by(F.struct("m", "x"), F.when(F.col("i") < F.col("n"), F.col("i"))).alias("last2"),
        F.min_by(F.struct("m", "x"), F.when(F.col("i") > 1, F.col("i"))).alias("first2"),
    )
    j = agg.crossJoin(mom)
    n = F.col("n").cast("double")
    u = 1 / F.sqrt(n)
    cn, cn1 = F.col("last.m") / F.sqrt("mm"), F.col("last2.m") / F.sqrt("mm")
    an = cn + 0.221157 * u - 0.147981 * u ** 2 - 2.071190 * u ** 3 + 4.434685 * u ** 4 - 2.706056 * u ** 5
    an1 = cn1 + 0.042981 * u - 0.293762 * u ** 2 - 1.752461 * u ** 3 + 5.682633 * u ** 4 - 3.582633 * u ** 5
    j = j.withColumn("an", an).withColumn("an1", an1)
    phi = (F.col("mm") - 2 * F.pow("last.m", 2) - 2 * F.pow("last2.m", 2)) / (1 - 2 * F.pow("an", 2) - 2 * F.pow("an1", 2))
    inner = F.col("mx") - (F.col("first.m") * F.col("first.x") + F.col("first2.m") * F.col("first2.x")
                           + F.col("last.m") * F.col("last.x") + F.col("last2.m") * F.col("last2.x"))
    ax = inner / F.sqrt(phi) + F.col("an") * (F.col("last.x") - F.col("first.x")) + F.col("an1") * (F.col("last2.x") - F.col("first2.x"))
    j = j.withColumn("w", F.pow(ax, 2) / ((n - 1) * F.col("var")))
    ln = F.log(n)
    mu = 0.0038915 * ln ** 3 - 0.083751 * ln ** 2 - 0.31082 * ln - 1.5861
    sg = F.exp(0.0030302 * ln ** 2 - 0.082676 * ln - 0.4803)
    j = j.withColumn("w_p_value", dist.normal_sf((F.log(1 - F.col("w")) - mu) / sg))
    # D'Agostino-Pearson: skewness and kurtosis z-scores
    y = F.col("g1") * F.sqrt(((n + 1) * (n + 3)) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + F.sqrt(2 * (beta2 - 1))
    delta = 1 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2 / (w2 - 1))
    ya = y / alpha
    z1 = delta * F.log(ya + F.sqrt(ya * ya + 1))
    b2 = F.col("g2") + 3
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    xk = (b2 - e) / F.sqrt(varb2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a_ = 6.0 + 8.0 / sb1 * (2.0 / sb1 + F.sqrt(1 + 4.0 / (sb1 * sb1)))
    t1 = 1 - 2 / (9 * a_)
    den = 1 + xk * F.sqrt(2 / (a_ - 4))
    t2 = F.signum(den) * F.pow(F.abs((1 - 2 / a_) / den), 1.0 / 3)
    z2 = (t1 - t2) / F.sqrt(2 / (9 * a_))
    j = j.withColumn("k2", z1 * z1 + z2 * z2)
    return j.select(
        F.col("n").cast("bigint").alias("n"), "w", "w_p_value", "k2", F.exp(-F.col("k2") / 2).alias("k2_p_value"),
        F.col("g1").alias("skewness"), F.col("g2").alias("excess_kurtosis"),
    )


def amount_kde(spark: SparkSession, base_dir: str, lo: float = 2.0, hi: float = 11.0, step: float = 0.1) -> DataFrame:
    """Gaussian KDE of log amount per family on a fixed grid: Silverman-style bandwidth
    ``s * n^(-1/5)``, all grid points evaluated in one aggregation pass.  A family whose
    amounts are all equal has no density (NULL)."""
    vals = family_amounts(spark, base_dir).where(F.col("x") > 0).select("part_family", F.log("x").alias("v"))
    stats = vals.groupBy("part_family").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s")).where(F.col("n") >= 2)
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    grid = [round(lo + i * step, 10) for i in range(int(round((hi - lo) / step)) + 1)]
    j = vals.join(broadcast_if_small(stats), on="part_family")
    sums = j.groupBy("part_family").agg(
        F.first("n").alias("n"), F.first("h").alias("h"),
        *[F.sum(F.exp(-F.pow(F.try_divide(F.lit(x) - F.col("v"), "h"), 2) / 2)).alias(f"k{i}") for i, x in enumerate(grid)],
    )
    stack = ", ".join(f"{x}D, k{i}" for i, x in enumerate(grid))
    long = sums.selectExpr("part_family", "n", "h", f"stack({len(grid)}, {stack}) as (x, k)")
    return long.select("part_family", F.col("x").cast("double"),
                       F.try_divide("k", F.col("n") * F.col("h") * math.sqrt(2 * math.pi)).alias("density"))


def part_binomial_test(spark: SparkSession, base_dir: str, code: str = "TSSW", p: float = 0.02) -> DataFrame:
    veh = table(spark, base_dir, "vehicles")
    sold = veh.where(F.col("retail_sale_date").isNotNull() & (F.col("retail_sale_date") != F.lit("9999-12-31").cast("date")))
    sold = sold.select("vin_sk", model_name().alias("mdl_nm"))
    parts = broadcast_if_small(table(spark, base_dir, "part_catalog").where(F.col("shrt_part_no") == code).select(F.col("part_no").alias("fail_part_no")))
    failed = _cur(spark, base_dir, "vin_sk", "fail_part_no").join(parts, on="fail_part_no", how="left_semi").select("vin_sk").distinct()
    g = sold.join(failed.withColumn("_f", F.lit(1)), on="vin_sk", how="left").groupBy("mdl_nm").agg(
        F.count(F.lit(1)).cast("bigint").alias("sold"), F.count("_f").cast("bigint").alias("failed")
    )
    return g.select("mdl_nm", "sold", "failed", (F.col("failed") / F.col("sold")).alias("rate"),
                    dist.binomial_upper_tail(F.col("failed"), F.col("sold"), F.lit(p)).alias("p_value"))


def claim_amount_distribution_fits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal, Rayleigh and gamma fits of claim amounts per part family."""
    from gearbox.operators.distfit import fit_distribution

    return fit_distribution(family_amounts(spark, base_dir), "x", "part_family")
