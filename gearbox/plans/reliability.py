"""Reliability jobs: bench life tests and field life data derived from claims."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.operators import reliability as rel
from gearbox.operators.joins import broadcast_if_small
from gearbox.plans.common import current_claims, is_sold, model_name, table

# Ages (hours) at which bench failure probabilities are reported.
DEFAULT_AGES = (100.0, 500.0, 1000.0)


def bench_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bench units with a positive time; failed when the status reads FAILED."""
    lt = table(spark, base_dir, "life_tests").where(F.col("time_hrs") > 0)
    return lt.withColumn("failed", F.upper(F.trim("status")) == "FAILED")


def median_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    u = bench_units(spark, base_dir).select("test_plan", "test_id", "time_hrs", "failed")
    return rel.median_ranks(u, "test_plan", "time_hrs", "failed", "test_id").select(
        "test_plan", "test_id", "time_hrs", "rank", "median_rank"
    )


def adjusted_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    u = bench_units(spark, base_dir).select("test_plan", "test_id", "time_hrs", "failed")
    return rel.adjusted_ranks(u, "test_plan", "time_hrs", "failed", "test_id").select(
        "test_plan", "test_id", "time_hrs", "failed", "reverse_rank", "adjusted_rank", "median_rank"
    )


def _plan_component(spark, base_dir) -> DataFrame:
    return bench_units(spark, base_dir).groupBy("test_plan").agg(F.min("component").alias("component"))


def weibull_rank_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    u = bench_units(spark, base_dir).select("test_plan", F.col("time_hrs").alias("time"), "failed")
    fit = rel.weibull_rank_regression(u, "test_plan")
    return fit.join(_plan_component(spark, base_dir), on="test_plan").select(
        "test_plan", "component", "n_units", "n_failures", "shape", "scale"
    )


def weibull_mle(spark: SparkSession, base_dir: str) -> DataFrame:
    u = bench_units(spark, base_dir).select("test_plan", F.col("time_hrs").alias("time"), "failed")
    return rel.weibull_mle(u, "test_plan")


def weibull_b_life(spark: SparkSession, base_dir: str, ages: Sequence[float] = DEFAULT_AGES) -> DataFrame:
    u = bench_units(spark, base_dir).select("test_plan", F.col("time_hrs").alias("time"), "failed")
    fit = rel.weibull_rank_regression(u, "test_plan")
    grid = F.array(*[F.lit(float(a)) for a in ages])
    return fit.select("test_plan", "shape", "scale", F.explode(grid).alias("age_hrs")).select(
        "test_plan", "age_hrs",
        rel.weibull_probability(F.col("shape"), F.col("scale"), F.col("age_hrs")).alias("prob_fail"),
        rel.weibull_b_life(F.col("shape"), F.col("scale")).alias("b10_hrs"),
    )


def kaplan_meier(spark: SparkSession, base_dir: str) -> DataFrame:
    u = bench_units(spark, base_dir).select("test_plan", F.col("time_hrs"), "failed")
    return rel.kaplan_meier(u, "test_plan", "time_hrs", "failed")


def bench_mode_weibull(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fit per component and failure mode; failures of other modes are suspensions.

    Units are paired with the (few) modes seen on their component, which
    multiplies the bench table by the number of modes per component only.
    """
    u = bench_units(spark, base_dir).withColumn("mode", F.upper(F.trim("failure_mode"))).drop("failure_mode")
    modes = u.where(F.col("mode").isNotNull()).select("component", F.col("mode").alias("failure_mode")).distinct()
    paired = u.join(modes, on="component").select(
        "component", "failure_mode", F.col("time_hrs").alias("time"),
        (F.col("failed") & F.coalesce(F.col("mode") == F.col("failure_mode"), F.lit(False))).alias("failed"),
    )
    return rel.weibull_rank_regression(paired, ["component", "failure_mode"])


def _failure_claims(spark, base_dir, code: str) -> DataFrame:
    claims = current_claims(table(spark, base_dir, "claims").select(
        "clm_sk", "clm_version", "vin_sk", "ro_date", "fail_part_no", "camp_sk"))
    parts = broadcast_if_small(
        table(spark, base_dir, "part_catalog").where(F.col("shrt_part_no") == code).select(F.col("part_no").alias("fail_part_no"))
    )
    return claims.where(F.col("camp_sk") <= 0).join(parts, on="fail_part_no", how="left_semi")


def life_data(spark: SparkSession, base_dir: str, code: str = "TSSW") -> DataFrame:
    """Days from retail sale to first claim on ``code`` per sold vehicle; the rest are
    suspended at the data cut (latest repair date of all claims)."""
    veh = table(spark, base_dir, "vehicles").where(is_sold()).select(
        "vin_sk", "mdl_yr", model_name().alias("mdl_nm"), "retail_sale_date"
    )
    first = _failure_claims(spark, base_dir, code).groupBy("vin_sk").agg(F.min("ro_date").alias("first_fail"))
    cut = table(spark, base_dir, "claims").agg(F.max("ro_date").alias("cut"))
    j = veh.join(first, on="vin_sk", how="left").crossJoin(F.broadcast(cut))
    failed = F.col("first_fail").isNotNull()
    days = F.when(failed, F.greatest(F.datediff("first_fail", "retail_sale_date"), F.lit(0))).otherwise(
        F.datediff("cut", "retail_sale_date")
    )
    return j.select(
        F.lit(code).alias("shrt_part_no"), "vin_sk", "mdl_yr", "mdl_nm", days.cast("int").alias("time_days"),
        failed.alias("failed"),
    )


def life_data_from_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return life_data(spark, base_dir, "TSSW")


def field_weibull_by_cohort(spark: SparkSession, base_dir: str, code: str = "TSSW") -> DataFrame:
    """Rank-regression Weibull per model year and model on field life data (days + 1)."""
    units = life_data(spark, base_dir, code).select(
        "mdl_yr", "mdl_nm", (F.col("time_days") + 1).alias("time"), "failed"
    )
    return rel.weibull_rank_regression(units, ["mdl_yr", "mdl_nm"])


def field_failure_forecast(spark: SparkSession, base_dir: str, code: str = "TSSW", horizon: int = 365) -> DataFrame:
    """Failures to expect within ``horizon`` days among vehicles that still run, per model year and
    model, to plan spare parts: each vehicle's chance follows from its age and its cohort's fit."""
    cohort = ["mdl_yr", "mdl_nm"]
    units = life_data(spark, base_dir, code).select(*cohort, (F.greatest("time_days", F.lit(0)) + 1).alias("time"), "failed")
    ages = units.groupBy(*cohort, "time").agg(F.count_if(~F.col("failed")).alias("n"))
    fit = rel.weibull_rank_regression(units, cohort).select(*cohort, "shape", "scale")
    now, then = (F.pow((F.col("time") + h) / F.col("scale"), F.col("shape")) for h in (0, horizon))
    return ages.join(fit, cohort).groupBy(*cohort).agg(
        F.sum("n").alias("n_at_risk"), F.sum(F.col("n") * (1 - F.exp(now - then))).alias("expected_failures"))


def crow_amsaa(spark: SparkSession, base_dir: str, horizon_days: float = 5479.0) -> DataFrame:
    veh = table(spark, base_dir, "vehicles").select("vin_sk", model_name().alias("mdl_nm"), "retail_sale_date")
    start = veh.where(is_sold()).groupBy("mdl_nm").agg(F.min("retail_sale_date").alias("start"))
    claims = current_claims(table(spark, base_dir, "claims").select("clm_sk", "clm_version", "vin_sk", "ro_date", "camp_sk"))
    ev = (
        claims.where(F.col("camp_sk") <= 0)
        .join(veh.select("vin_sk", "mdl_nm"), on="vin_sk")
        .join(broadcast_if_small(start), on="mdl_nm")
        .where(F.col("ro_date") >= F.col("start"))
        .select("mdl_nm", (F.datediff("ro_date", "start") + 1).alias("t"))
    )
    fits = rel.crow_amsaa(ev, "mdl_nm", "t", horizon_days)
    # Models without events keep their row, with no fit.
    every = veh.where(F.col("mdl_nm").isNotNull()).select("mdl_nm").distinct()
    return every.join(fits, on="mdl_nm", how="left").fillna(0, ["n_events", "n_points"])
