"""Warranty reports over claims, vehicles, replaced parts, the part catalog and dealers.

Every job starts from each claim's latest revision (``current_claims``) and
aggregates before any ordered step, so windows run over parts, states, months
or days - never over the claim fact itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearbox.operators import clean
from gearbox.operators.joins import broadcast_if_small
from gearbox.plans.common import (
    DEFAULT_CODES,
    MAX_MILEAGE,
    claims_with_replaced_codes,
    current_claims,
    defect_countable,
    is_sold,
    model_name,
    month_text,
    table,
)
from gearbox.session import written

DEC = "decimal(22,2)"


def _cur(spark, base_dir, *cols) -> DataFrame:
    claims = table(spark, base_dir, "claims")
    if cols:
        claims = claims.select("clm_sk", "clm_version", *[c for c in cols if c not in ("clm_sk", "clm_version")])
    return current_claims(claims)


def _countable_claims(spark, base_dir, codes: Sequence[str]) -> DataFrame:
    """Current claims counted by defect-rate reports, with their vehicle's cohort."""
    claims = _cur(spark, base_dir, "clm_no", "vin_sk", "ro_date", "fail_part_no", "camp_sk",
                  "subl_01_cd", "subl_02_cd", "claim_amt")
    claims = claims.where(defect_countable())
    with_part = claims_with_replaced_codes(
        table(spark, base_dir, "replaced_parts"), broadcast_if_small(table(spark, base_dir, "part_catalog")), codes
    )
    claims = claims.join(with_part, on="clm_sk", how="left_semi")
    veh = table(spark, base_dir, "vehicles").select(
        "vin_sk", "mdl_yr", model_name().alias("mdl_nm"), "fctry_cd", "af_off_date"
    )
    return claims.join(veh, on="vin_sk")


def defect_rate_report(spark: SparkSession, base_dir: str, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """Cumulative defect rate (%) per cohort by months from start of sales.

    Sales and claims are each reduced to (cohort, month) counts first; a month
    spine per cohort is then filled and two running sums are taken per cohort.
    """
    cohort = ["mdl_yr", "mdl_nm", "fctry_cd"]
    veh = table(spark, base_dir, "vehicles").select(
        "mdl_yr", model_name().alias("mdl_nm"), "fctry_cd", "retail_sale_date"
    )
    sales = (
        veh.where(is_sold())
        .groupBy(*cohort, F.trunc("retail_sale_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("sales"), F.lit(0).cast("bigint").alias("claims"))
    )
    claims = (
        _countable_claims(spark, base_dir, codes)
        .groupBy(*cohort, F.trunc("ro_date", "month").alias("month"))
        .agg(F.lit(0).cast("bigint").alias("sales"), F.count(F.lit(1)).alias("claims"))
    )
    monthly = sales.unionByName(claims).groupBy(*cohort, "month").agg(
        F.sum("sales").alias("sales"), F.sum("claims").alias("claims")
    )
    last_month = monthly.agg(F.max("month").alias("last_month"))
    starts = sales.groupBy(*cohort).agg(F.min("month").alias("first_month"))
    spine = (
        starts.crossJoin(F.broadcast(last_month))
        .where(F.col("first_month") < F.col("last_month"))
        .select(*cohort, "first_month",
                F.explode(F.sequence("first_month", F.add_months("last_month", -1), F.expr("interval 1 month"))).alias("month"))
    )
    # claims before the first sales month still count in the running totals
    early = monthly.join(starts, on=cohort).where(F.col("month") < F.col("first_month")).groupBy(*cohort).agg(
        F.sum("claims").alias("early_claims")
    )
    w = Window.partitionBy(*cohort).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = (
        spine.join(monthly, on=cohort + ["month"], how="left")
        .join(early, on=cohort, how="left")
        .select(
            *cohort, "first_month", "month",
            F.coalesce("sales", F.lit(0)).alias("sales"),
            F.coalesce("claims", F.lit(0)).alias("claims"),
            F.coalesce("early_claims", F.lit(0)).alias("early_claims"),
        )
    )
    report = filled.select(
        *cohort,
        F.months_between("month", "first_month").cast("int").alias("mfss"),
        month_text("month").alias("ro_month"),
        F.sum("sales").over(w).cast("bigint").alias("cum_sales"),
        (F.sum("claims").over(w) + F.col("early_claims")).cast("bigint").alias("cum_claims"),
    ).withColumn("cum_defect_rate", (F.lit(100.0) * F.col("cum_claims") / F.col("cum_sales")).cast("double"))
    return written(report, "defect-rate-report")


def sales_claims_summary(spark: SparkSession, base_dir: str, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """Vehicles built and sold, claim count and amount per cohort, month and build month.

    Each fact is summed on its own before the union (map-side pre-aggregation).
    """
    keys = ["mdl_yr", "mdl_nm", "fctry_cd", "ro_month", "af_month"]
    veh = table(spark, base_dir, "vehicles").where(F.col("retail_sale_date").isNotNull())
    sold = is_sold()
    units = veh.groupBy(
        "mdl_yr", model_name().alias("mdl_nm"), "fctry_cd",
        F.when(sold, month_text("retail_sale_date")).otherwise(F.lit("9999-12")).alias("ro_month"),
        month_text("af_off_date").alias("af_month"),
    ).agg(
        F.count_if(sold).alias("sale_qty"),
        F.count(F.lit(1)).alias("veh_qty"),
        F.lit(0).cast("bigint").alias("claim_qty"),
        F.lit(0).cast(DEC).alias("claim_amt"),
    )
    claims = _countable_claims(spark, base_dir, codes).groupBy(
        "mdl_yr", "mdl_nm", "fctry_cd", month_text("ro_date").alias("ro_month"), month_text("af_off_date").alias("af_month")
    ).agg(
        F.lit(0).cast("bigint").alias("sale_qty"),
        F.lit(0).cast("bigint").alias("veh_qty"),
        F.count(F.lit(1)).alias("claim_qty"),
        F.coalesce(F.sum("claim_amt"), F.lit(0)).cast(DEC).alias("claim_amt"),
    )
    return units.unionByName(claims).groupBy(*keys).agg(
        F.sum("sale_qty").cast("bigint").alias("sale_qty"),
        F.sum("veh_qty").cast("bigint").alias("veh_qty"),
        F.sum("claim_qty").cast("bigint").alias("claim_qty"),
        F.sum("claim_amt").cast(DEC).alias("claim_amt"),
    )


def pareto_failed_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims per failed part with share and running (Pareto) share.

    The ordered running sum runs over the per-part table, whose size is the
    number of part numbers, not the number of claims.
    """
    counts = _cur(spark, base_dir, "fail_part_no").groupBy("fail_part_no").agg(F.count(F.lit(1)).alias("claims"))
    total = counts.agg(F.sum("claims").alias("_total"))
    w = Window.orderBy(F.desc("claims"), F.asc("fail_part_no"))
    return (
        counts.crossJoin(F.broadcast(total))
        .withColumn("share", (F.col("claims") / F.col("_total")).cast("double"))
        .select(
            "fail_part_no", F.col("claims").cast("bigint"), "share",
            F.row_number().over(w).cast("int").alias("position"),
            F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum_share"),
        )
    )


def campaign_cost_share(spark: SparkSession, base_dir: str) -> DataFrame:
    claims = _cur(spark, base_dir, "vin_sk", "camp_sk", "claim_amt")
    veh = table(spark, base_dir, "vehicles").select("vin_sk", "mdl_yr", model_name().alias("mdl_nm"))
    g = claims.join(veh, on="vin_sk").groupBy("mdl_yr", "mdl_nm").agg(
        F.coalesce(F.sum("claim_amt"), F.lit(0)).cast(DEC).alias("total_amt"),
        F.coalesce(F.sum(F.when(F.col("camp_sk") > 0, F.col("claim_amt"))), F.lit(0)).cast(DEC).alias("campaign_amt"),
    )
    return g.withColumn(
        "campaign_share",
        F.when(F.col("total_amt") == 0, F.lit(None)).otherwise(F.col("campaign_amt") / F.col("total_amt")).cast("double"),
    )


def costliest_claim_per_dealer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest claim per repairing dealer (ties: smaller clm_sk), as a partial ``max_by``."""
    claims = _cur(spark, base_dir, "dealer_cd", "claim_amt", "fail_part_no").where(F.col("claim_amt").isNotNull())
    best = claims.groupBy("dealer_cd").agg(
        F.max_by(F.struct("clm_sk", "claim_amt", "fail_part_no"), F.struct(F.col("claim_amt"), -F.col("clm_sk"))).alias("b")
    )
    return best.select("dealer_cd", "b.clm_sk", "b.claim_amt", "b.fail_part_no")


def _claims_by_state(spark, base_dir, *cols) -> DataFrame:
    claims = _cur(spark, base_dir, "dealer_cd", *cols)
    dealers = broadcast_if_small(
        table(spark, base_dir, "dealers").where(F.col("state_cd").isNotNull()).select("dealer_cd", "state_cd")
    )
    return claims.join(dealers, on="dealer_cd")


def dealer_top_share(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    per_dealer = _claims_by_state(spark, base_dir).groupBy("state_cd", "dealer_cd").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("state_cd").orderBy(F.desc("n"), F.asc("dealer_cd"))
    ranked = per_dealer.withColumn("_r", F.row_number().over(w))
    return ranked.groupBy("state_cd").agg(
        F.sum("n").cast("bigint").alias("claims"),
        F.sum(F.when(F.col("_r") <= top, F.col("n")).otherwise(0)).cast("bigint").alias("top3_claims"),
    ).withColumn("top3_share", (F.col("top3_claims") / F.col("claims")).cast("double"))


def mileage_histogram(spark: SparkSession, base_dir: str, width: int = 10000, max_bin: int = 30) -> DataFrame:
    m = F.col("ro_mileage")
    claims = _cur(spark, base_dir, "ro_mileage").where(m.isNotNull() & (m >= 0) & (m <= MAX_MILEAGE))
    counts = claims.groupBy(F.floor(m / width).cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("claims"))
    bins = spark.range(0, max_bin + 1).select(F.col("id").cast("int").alias("bin"))
    total = counts.agg(F.sum("claims").alias("_total"))
    return (
        bins.join(counts, on="bin", how="left")
        .crossJoin(F.broadcast(total))
        .select(
            "bin",
            (F.col("bin") * width).cast("int").alias("lower"),
            ((F.col("bin") + 1) * width).cast("int").alias("upper"),
            F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
            (F.coalesce("claims", F.lit(0)) / (F.col("_total") * width)).cast("double").alias("density"),
        )
    )


def _amounts_by_family(spark, base_dir) -> DataFrame:
    claims = _cur(spark, base_dir, "fail_part_no", "claim_amt").where(F.col("claim_amt").isNotNull())
    cat = broadcast_if_small(table(spark, base_dir, "part_catalog").select(F.col("part_no").alias("fail_part_no"), "part_family"))
    return claims.join(cat, on="fail_part_no").select("part_family", F.col("claim_amt").cast("double").alias("amt"))


def claim_amount_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per part family (two passes)."""
    vals = _amounts_by_family(spark, base_dir)
    q = vals.groupBy("part_family").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("amt", 0.25).alias("q1"),
        F.percentile("amt", 0.5).alias("median"),
        F.percentile("amt", 0.75).alias("q3"),
    ).withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    j = vals.join(broadcast_if_small(q.select("part_family", "_lo", "_hi")), on="part_family")
    w = j.groupBy("part_family").agg(
        F.min(F.when(F.col("amt") >= F.col("_lo"), F.col("amt"))).alias("low_whisker"),
        F.max(F.when(F.col("amt") <= F.col("_hi"), F.col("amt"))).alias("high_whisker"),
        F.count_if((F.col("amt") < F.col("_lo")) | (F.col("amt") > F.col("_hi"))).alias("outliers"),
    )
    return q.join(w, on="part_family").select(
        "part_family", F.col("n").cast("bigint"), "q1", "median", "q3", "low_whisker", "high_whisker",
        F.col("outliers").cast("bigint"),
    )


def claim_amount_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    vals = _amounts_by_family(spark, base_dir)
    return vals.groupBy("part_family").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("amt").alias("mean"),
        F.stddev_samp("amt").alias("std"),
        F.min("amt").alias("min"),
        F.percentile("amt", 0.25).alias("q25"),
        F.percentile("amt", 0.5).alias("median"),
        F.percentile("amt", 0.75).alias("q75"),
        F.max("amt").alias("max"),
        (F.stddev_samp("amt") / F.sqrt(F.count(F.lit(1)))).alias("sem"),
        F.skewness("amt").alias("skewness"),
        F.kurtosis("amt").alias("kurtosis"),
    )


def state_claim_classes(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    per_state = _claims_by_state(spark, base_dir).groupBy("state_cd").agg(F.count(F.lit(1)).alias("claims"))
    states = table(spark, base_dir, "dealers").where(F.col("state_cd").isNotNull()).select("state_cd").distinct()
    full = states.join(per_state, on="state_cd", how="left").select(
        "state_cd", F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims")
    )
    mx = full.agg(F.max("claims").alias("_m"))
    return full.crossJoin(F.broadcast(mx)).select(
        "state_cd", "claims",
        F.when(F.col("_m") == 0, F.lit(0)).otherwise(F.floor(F.col("claims") / F.col("_m") * (k - 1))).cast("int").alias("shade"),
    )


def state_median_report(spark: SparkSession, base_dir: str, min_claims: int = 100, n: int = 10) -> DataFrame:
    per_state = _claims_by_state(spark, base_dir, "claim_amt", "labor_hrs").groupBy("state_cd").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.median(F.col("claim_amt").cast("double")).alias("median_amt"),
        F.median("labor_hrs").alias("median_labor"),
    ).where(F.col("claims") >= min_claims)
    w = Window.orderBy(F.desc_nulls_last("median_amt"), F.asc("state_cd"))
    return per_state.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n).select(
        "position", "state_cd", "claims", "median_amt", "median_labor"
    )


def claim_metric_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation and sample covariance of each ordered pair, one aggregation pass."""
    c = _cur(spark, base_dir, "ro_mileage", "claim_amt", "labor_hrs").select(
        F.when(F.col("ro_mileage") <= MAX_MILEAGE, F.col("ro_mileage")).cast("double").alias("ro_mileage"),
        F.col("claim_amt").cast("double").alias("claim_amt"),
        F.col("labor_hrs"),
    )
    names = ["ro_mileage", "claim_amt", "labor_hrs"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [F.count_if(both).alias(f"n{i}"), F.corr(xa, xb).alias(f"r{i}"), F.covar_samp(xa, xb).alias(f"c{i}")]
    row = c.agg(*aggs)
    parts = []
    for i, (a, b) in enumerate(pairs):
        parts += [f"'{a}', '{b}', n{i}, r{i}, c{i}", f"'{b}', '{a}', n{i}, r{i}, c{i}"]
    return row.selectExpr(f"stack({len(parts)}, {', '.join(parts)}) as (var_a, var_b, n, corr, cov)").select(
        "var_a", "var_b", F.col("n").cast("bigint"), F.col("corr").cast("double"), F.col("cov").cast("double")
    )


def claim_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.null_profile(table(spark, base_dir, "claims"))


def claim_text_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.string_profile(table(spark, base_dir, "claims"))


def claims_clean_by_missingness(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.clean_by_missingness(table(spark, base_dir, "claims"))


def rare_part_lumping(spark: SparkSession, base_dir: str, min_count: int = 100) -> DataFrame:
    counts = _cur(spark, base_dir, "fail_part_no").groupBy("fail_part_no").agg(F.count(F.lit(1)).alias("n"))
    grouped = counts.select(
        F.when(F.col("n") < min_count, F.lit("Other")).otherwise(F.col("fail_part_no")).alias("part_group"), "n"
    ).groupBy("part_group").agg(F.sum("n").alias("claims"))
    total = grouped.agg(F.sum("claims").alias("_t"))
    return grouped.crossJoin(F.broadcast(total)).select(
        "part_group", F.col("claims").cast("bigint"), (F.col("claims") / F.col("_t")).cast("double").alias("share")
    )


def duplicate_claim_report(spark: SparkSession, base_dir: str) -> DataFrame:
    claims = table(spark, base_dir, "claims").select("clm_sk", "clm_version", "processed_ts")
    return clean.find_duplicates(claims, ["clm_sk", "clm_version"], ts="processed_ts").select(
        "clm_sk", "clm_version", F.col("copies").cast("bigint"), "first_processed_ts"
    )


def zero_repeat_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim cost on the first replaced-part row of each claim, zero on the rest."""
    claims = _cur(spark, base_dir, "claim_amt")
    rp = table(spark, base_dir, "replaced_parts").select("clm_sk", "repl_part_no", "repl_part_qty", "adj_part_qty")
    w = Window.partitionBy("clm_sk").orderBy("repl_part_no", "repl_part_qty", "adj_part_qty")
    j = claims.join(rp, on="clm_sk")
    return j.select(
        "clm_sk", "repl_part_no", "repl_part_qty",
        F.when(F.row_number().over(w) == 1, F.col("claim_amt")).otherwise(F.lit(0).cast("decimal(12,2)")).cast("decimal(12,2)").alias("cost"),
    )


def orphan_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    claims = _cur(spark, base_dir, "vin_sk", "ro_date", "dealer_cd", "claim_amt")
    veh = table(spark, base_dir, "vehicles").select("vin_sk")
    return claims.join(veh, on="vin_sk", how="left_anti").select("clm_sk", "vin_sk", "ro_date", "dealer_cd", "claim_amt")


def claim_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star join: vehicle (inner), part (left) and the dealer table in two roles."""
    claims = _cur(spark, base_dir, "vin_sk", "ro_date", "claim_amt", "fail_part_no", "dealer_cd")
    veh = table(spark, base_dir, "vehicles").select(
        "vin_sk", "mdl_yr", model_name().alias("mdl_nm"), "fctry_cd", F.col("dealer_cd").alias("sale_dealer")
    )
    cat = broadcast_if_small(
        table(spark, base_dir, "part_catalog").select(F.col("part_no").alias("fail_part_no"), "shrt_part_no", "part_family")
    )
    dealers = table(spark, base_dir, "dealers").select("dealer_cd", "state_cd")
    rep = broadcast_if_small(dealers.select("dealer_cd", F.col("state_cd").alias("repair_state")))
    sale = broadcast_if_small(dealers.select(F.col("dealer_cd").alias("sale_dealer"), F.col("state_cd").alias("sale_state")))
    j = (
        claims.join(veh, on="vin_sk")
        .join(cat, on="fail_part_no", how="left")
        .join(rep, on="dealer_cd", how="left")
        .join(sale, on="sale_dealer", how="left")
    )
    return j.select("clm_sk", "ro_date", "claim_amt", "mdl_yr", "mdl_nm", "fctry_cd", "shrt_part_no", "part_family",
                    "repair_state", "sale_state")


def replaced_part_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parts replaced together: pairs per claim (a claim lists few parts), counted over claims."""
    from gearbox.operators.joins import pair_join

    rp = table(spark, base_dir, "replaced_parts").select("clm_sk", "repl_part_no")
    pairs = pair_join(rp, "clm_sk", "repl_part_no", "part_a", "part_b")
    return pairs.groupBy("part_a", "part_b").agg(F.count(F.lit(1)).cast("bigint").alias("claims"))


def dealer_monthly_change(spark: SparkSession, base_dir: str) -> DataFrame:
    claims = _cur(spark, base_dir, "dealer_cd", "ro_date")
    monthly = claims.groupBy("dealer_cd", F.trunc("ro_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("claims"))
    span = monthly.groupBy("dealer_cd").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = span.select("dealer_cd", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    full = spine.join(monthly, on=["dealer_cd", "month"], how="left").select(
        "dealer_cd", "month", F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims")
    )
    w = Window.partitionBy("dealer_cd").orderBy("month")
    prev = F.lag("claims").over(w)
    return full.select(
        "dealer_cd", "month", "claims", prev.cast("bigint").alias("prev_claims"),
        (F.col("claims") - prev).cast("bigint").alias("change"),
        F.when(prev == 0, F.lit(None)).otherwise((F.col("claims") - prev) / prev).cast("double").alias("pct_change"),
    )


def part_rolling_claims(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Trailing-window claim counts per part, over per-day totals (the hot part stays small)."""
    claims = _cur(spark, base_dir, "fail_part_no", "ro_date", "claim_amt")
    daily = claims.groupBy("fail_part_no", "ro_date").agg(
        F.count(F.lit(1)).alias("claims_day"), F.coalesce(F.sum("claim_amt"), F.lit(0)).alias("amt_day")
    )
    dn = F.unix_date("ro_date")
    w = Window.partitionBy("fail_part_no").orderBy(dn).rangeBetween(-(days - 1), 0)
    return daily.select(
        "fail_part_no", "ro_date", F.col("claims_day").cast("bigint"),
        F.sum("claims_day").over(w).cast("bigint").alias("claims_30d"),
        F.sum("amt_day").over(w).cast(DEC).alias("amt_30d"),
    )


def part_family_cost_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    fam = _amounts_family_decimal(spark, base_dir).groupBy("part_family").agg(
        F.coalesce(F.sum("claim_amt"), F.lit(0)).cast(DEC).alias("amount")
    )
    w = Window.orderBy(F.desc("amount"), F.asc("part_family"))
    steps = fam.select(
        F.row_number().over(w).cast("int").alias("step"), "part_family", "amount",
        F.coalesce(F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast(DEC).alias("start"),
    ).withColumn("end", (F.col("start") + F.col("amount")).cast(DEC))
    total = fam.agg(F.count(F.lit(1)).alias("m"), F.coalesce(F.sum("amount"), F.lit(0)).cast(DEC).alias("amount")).select(
        (F.col("m") + 1).cast("int").alias("step"), F.lit("Total").alias("part_family"), "amount",
        F.lit(0).cast(DEC).alias("start"), F.col("amount").alias("end"),
    )
    return steps.unionByName(total)


def _amounts_family_decimal(spark, base_dir) -> DataFrame:
    claims = _cur(spark, base_dir, "fail_part_no", "claim_amt")
    cat = broadcast_if_small(table(spark, base_dir, "part_catalog").select(F.col("part_no").alias("fail_part_no"), "part_family"))
    return claims.join(cat, on="fail_part_no")


def claim_calendar_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = table(spark, base_dir, "claims").select("processed_ts")
    counts = rows.groupBy(
        F.weekday("processed_ts").alias("weekday"), F.hour("processed_ts").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    slots = spark.range(0, 168).select((F.col("id") / 24).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour"))
    total = counts.agg(F.sum("n").alias("_t"))
    return slots.join(counts, on=["weekday", "hour"], how="left").crossJoin(F.broadcast(total)).select(
        "weekday", "hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        (F.coalesce("n", F.lit(0)) / F.col("_t")).cast("double").alias("share"),
    )


def symptom_model_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts by class and model with 'All' margins from one ``cube``; row shares."""
    claims = _cur(spark, base_dir, "vin_sk", "symp_class").where(F.col("symp_class").isNotNull())
    veh = table(spark, base_dir, "vehicles").select("vin_sk", model_name().alias("mdl_nm"))
    cube = claims.join(veh, on="vin_sk").cube("symp_class", "mdl_nm").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("symp_class").alias("gs"), F.grouping("mdl_nm").alias("gm")
    ).select(
        F.when(F.col("gs") == 1, F.lit("All")).otherwise(F.col("symp_class")).alias("symp_class"),
        F.when(F.col("gm") == 1, F.lit("All")).otherwise(F.col("mdl_nm")).alias("mdl_nm"),
        F.col("n").cast("bigint").alias("n"), "gm",
    )
    totals = cube.where(F.col("gm") == 1).select("symp_class", F.col("n").alias("_rt"))
    return cube.join(broadcast_if_small(totals), on="symp_class").select(
        "symp_class", "mdl_nm", "n", (F.col("n") / F.col("_rt")).cast("double").alias("row_share")
    )


def claims_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star-schema split: surrogate-keyed vehicle, dealer and part dimensions, and the fact.

    Returns the fact table; :func:`normalize_tables` returns all four.
    """
    return normalize_tables(spark, base_dir)["claim_fact"]


def normalize_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Dimension tables for vehicles, dealers and parts referenced by current claims, and the
    claim fact linked to them.  Surrogate keys are ``xxhash64`` of the natural key: stable
    across runs and computed row by row, with no global sort or numbering pass."""
    claims = _cur(spark, base_dir, "vin_sk", "dealer_cd", "fail_part_no", "ro_date", "ro_mileage", "claim_amt", "labor_hrs")
    veh = table(spark, base_dir, "vehicles").select("vin_sk", "vin", "mdl_yr", model_name().alias("mdl_nm"), "fctry_cd", "trim_lvl")
    dealers = table(spark, base_dir, "dealers").select("dealer_cd", "dealer_nm", "city", "state_cd", "zone_cd")
    parts = table(spark, base_dir, "part_catalog").select("part_no", "shrt_part_no", "part_desc", "part_family")
    dim_vehicle = veh.join(claims.select("vin_sk").distinct(), on="vin_sk", how="left_semi").withColumn(
        "vehicle_key", F.xxhash64("vin_sk"))
    dim_dealer = dealers.join(claims.select("dealer_cd").distinct(), on="dealer_cd", how="left_semi").withColumn(
        "dealer_key", F.xxhash64("dealer_cd"))
    dim_part = parts.join(claims.select(F.col("fail_part_no").alias("part_no")).distinct(), on="part_no", how="left_semi").withColumn(
        "part_key", F.xxhash64("part_no"))
    fact = (
        claims.join(dim_vehicle.select("vin_sk", "vehicle_key"), on="vin_sk", how="left")
        .join(dim_dealer.select("dealer_cd", "dealer_key"), on="dealer_cd", how="left")
        .join(broadcast_if_small(dim_part.select(F.col("part_no").alias("fail_part_no"), "part_key")), on="fail_part_no", how="left")
        .select("clm_sk", "vehicle_key", "dealer_key", "part_key", "ro_date", "ro_mileage", "claim_amt", "labor_hrs")
    )
    return {"dim_vehicle": dim_vehicle, "dim_dealer": dim_dealer, "dim_part": dim_part, "claim_fact": fact}


def claims_per_thousand_by_mis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims per thousand vehicles and claim cost per vehicle at risk, by months in service,
    per model year and model (both also cumulated over months).

    Months in service count calendar months from the sale month.  A vehicle is
    at risk at month m when the data cut (latest repair date) is at least m
    months after its sale; claims are current, non-campaign claims on sold
    vehicles repaired on or after the sale.  Exposure is a reverse running sum
    over months of the vehicles' last observable month, so no vehicle is
    expanded into one row per month.
    """
    cohort = ["mdl_yr", "mdl_nm"]

    def mis(d):
        return (F.year(d) - F.year("retail_sale_date")) * 12 + F.month(d) - F.month("retail_sale_date")

    cut = table(spark, base_dir, "claims").agg(F.max("ro_date").alias("cut"))
    veh = table(spark, base_dir, "vehicles").where(is_sold()).select("vin_sk", "mdl_yr", model_name().alias("mdl_nm"), "retail_sale_date")
    veh = veh.crossJoin(F.broadcast(cut)).where(F.col("retail_sale_date") <= F.col("cut"))
    last = veh.groupBy(*cohort, mis(F.col("cut")).alias("mis")).agg(F.count(F.lit(1)).alias("leaving"))
    w = Window.partitionBy(*cohort).orderBy(F.desc("mis")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    span = last.groupBy(*cohort).agg(F.max("mis").alias("hi"))
    grid = span.select(*cohort, F.explode(F.sequence(F.lit(0), F.col("hi"))).alias("mis"))
    exposure = grid.join(last, on=cohort + ["mis"], how="left").withColumn(
        "at_risk", F.sum(F.coalesce("leaving", F.lit(0))).over(w)).drop("leaving")
    claims = current_claims(table(spark, base_dir, "claims").select("clm_sk", "clm_version", "vin_sk", "ro_date", "camp_sk", "claim_amt"))
    c = claims.where(F.col("camp_sk") <= 0).join(veh.select("vin_sk", *cohort, "retail_sale_date"), on="vin_sk").where(
        F.col("ro_date") >= F.col("retail_sale_date")).groupBy(*cohort, mis(F.col("ro_date")).alias("mis")).agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_amt").alias("amount"))
    out = exposure.join(c, on=cohort + ["mis"], how="left").withColumn("claims", F.coalesce("claims", F.lit(0)).cast("bigint"))
    out = out.withColumn("amount", F.coalesce("amount", F.lit(0)).cast(DEC))
    rate = (1000.0 * F.col("claims") / F.col("at_risk"))
    cpu = F.col("amount").cast("double") / F.col("at_risk")
    cw = Window.partitionBy(*cohort).orderBy("mis").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.select(*cohort, F.col("mis").cast("int"), F.col("at_risk").cast("bigint"), "claims",
                      rate.alias("per_thousand"), F.sum(rate).over(cw).alias("cum_per_thousand"),
                      "amount", cpu.alias("cost_per_unit"), F.sum(cpu).over(cw).alias("cum_cost_per_unit"))


def claim_reporting_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from repair to first receipt of each claim, summarised per repair month: claims,
    median and maximum lag, and the share received within 30, 60 and 90 days.

    The first receipt is the earliest ``processed_ts`` over a claim's revisions and
    copies (a partial ``min`` per claim)."""
    c = table(spark, base_dir, "claims").groupBy("clm_sk").agg(
        F.min("ro_date").alias("ro_date"), F.min("processed_ts").alias("first_ts"))
    lag = F.datediff(F.to_date("first_ts"), F.col("ro_date"))
    d = c.select(month_text("ro_date").alias("ro_month"), lag.alias("lag"))
    return d.groupBy("ro_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.median("lag").cast("double").alias("median_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        *[F.avg(F.when(F.col("lag") <= k, 1.0).otherwise(0.0)).alias(f"within_{k}d") for k in (30, 60, 90)],
    )


def repeat_repair_rate(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    """Share of each repairing dealer's claims followed, within ``days`` of the repair, by
    another claim on the same vehicle and failed part (a repeat repair).  Claims of the last
    ``days`` days don't count yet, as their repeats may still come.  The ordering
    window runs per (vehicle, part), which holds a handful of claims."""
    c = _cur(spark, base_dir, "vin_sk", "fail_part_no", "ro_date", "dealer_cd")
    w = Window.partitionBy("vin_sk", "fail_part_no").orderBy("ro_date", "clm_sk")
    nxt = F.lead("ro_date").over(w)
    c = c.withColumn("repeat", F.coalesce(F.datediff(nxt, F.col("ro_date")) <= days, F.lit(False)))
    last = c.agg(F.date_sub(F.max("ro_date"), days).alias("_last"))
    c = c.crossJoin(F.broadcast(last)).where(F.col("ro_date") <= F.col("_last"))
    return c.groupBy("dealer_cd").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.count_if("repeat").cast("bigint").alias("repeats"),
    ).withColumn("repeat_rate", F.col("repeats") / F.col("claims"))
