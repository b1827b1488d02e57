"""Building blocks shared by the warranty jobs: current claims, cohorts, exclusions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.operators.clean import latest_per_key
from gearbox.operators.joins import estimated_bytes
from gearbox.session import configure
from gearbox.sources.tables import read_table

# Sale date carried by vehicles that were never sold.
UNSOLD_DATE = "9999-12-31"
# Short part code the warranty reports follow unless told otherwise (turn-signal switch).
DEFAULT_CODES = ("TSSW",)
# Odometer readings above this are placeholders, not mileages.
MAX_MILEAGE = 300000
# Bytes of a stored table for which a shuffle starts with one more partition.
STORED_SHARE = 2 << 20


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a warehouse table for a report.  The session is first pinned to the settings
    the reports rely on (UTC, adaptive execution) and the package is made importable on
    executors; both are no-ops after the first call on a session."""
    configure(spark)
    df = read_table(spark, base_dir, name)
    spread(spark, estimated_bytes(df))
    return df


def spread(spark: SparkSession, stored_bytes: int) -> None:
    """Let shuffles start with as many partitions as a table of this size needs, so that a task's
    share doesn't grow with the table.  Adaptive execution joins those that turn out small;
    since stored texts unpack to many times their size, it stops at 16 MB unless the session
    says otherwise."""
    start, size = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = max(stored_bytes // STORED_SHARE, usual)
    if wanted > int(spark.conf.get(start, None) or usual):
        spark.conf.set(start, str(wanted))
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, "16m")


def current_claims(claims: DataFrame) -> DataFrame:
    """Each claim's latest revision, re-sent copies collapsed."""
    return latest_per_key(claims, "clm_sk", "clm_version")


def model_name(col: str = "mdl_nm") -> Column:
    """Model names differ in case and trailing spaces; this is the canonical form."""
    return F.upper(F.trim(F.col(col)))


def is_sold(col: str = "retail_sale_date") -> Column:
    return F.col(col).isNotNull() & (F.col(col) != F.lit(UNSOLD_DATE).cast("date"))


def defect_countable(c: str = "") -> Column:
    """Claims that count toward defect rates: not a campaign, transport or R claim,
    not an accessory part, not goodwill."""
    p = f"{c}." if c else ""
    return ~(
        (F.col(f"{p}camp_sk") > 0)
        | F.col(f"{p}clm_no").startswith("T")
        | F.col(f"{p}clm_no").startswith("R")
        | F.col(f"{p}fail_part_no").startswith("08")
        | F.coalesce(F.col(f"{p}subl_01_cd") == "GW", F.lit(False))
        | F.coalesce(F.col(f"{p}subl_02_cd") == "GW", F.lit(False))
    )


def claims_with_replaced_codes(replaced: DataFrame, catalog: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Distinct ``clm_sk`` having a replaced part (both quantities > 0) of one of ``codes``."""
    parts = catalog.where(F.col("shrt_part_no").isin(list(codes))).select(F.col("part_no").alias("repl_part_no"))
    rp = replaced.where((F.col("repl_part_qty") > 0) & (F.col("adj_part_qty") > 0)).select("clm_sk", "repl_part_no")
    return rp.join(parts, on="repl_part_no", how="left_semi").select("clm_sk").distinct()


def month_text(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def monthly_model_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly current-claim counts per model, every month from first to last claim month.

    Aggregated to (model, month) before the calendar spine is built, so the
    ordered work later runs over months, never over claims.
    """
    claims = current_claims(table(spark, base_dir, "claims").select("clm_sk", "clm_version", "vin_sk", "ro_date"))
    veh = table(spark, base_dir, "vehicles").select("vin_sk", model_name().alias("mdl_nm"))
    monthly = (
        claims.join(veh, on="vin_sk")
        .groupBy("mdl_nm", F.trunc("ro_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("y"))
    )
    span = monthly.groupBy("mdl_nm").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = span.select("mdl_nm", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    return (
        spine.join(monthly, on=["mdl_nm", "month"], how="left")
        .select("mdl_nm", "month", F.coalesce("y", F.lit(0)).cast("bigint").alias("y"))
    )
