"""Vehicle build documents: flattening nested documents and pivoting feature groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.plans.common import table
from gearbox.session import written

# Feature groups that get a column of their own in the feature pivot.
FEATURE_GROUPS = ("ENGINE", "TRANSMISSION", "DRIVETRAIN")


def build_doc_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per document, invoice order and feature; documents whose orders or
    features are empty or NULL give no rows (inner explode)."""
    d = table(spark, base_dir, "build_docs")
    o = d.select("vin_sk", "received_ts", "doc", F.explode("doc.invoice.orders").alias("o"))
    f = o.select("*", F.explode("doc.features").alias("f"))
    flat = f.select(
        "vin_sk", "received_ts",
        F.col("doc.vin").alias("vin"),
        F.to_date(F.col("doc.build_date"), "yyyy-MM-dd").alias("build_date"),
        F.col("doc.year").alias("year"), F.col("doc.make").alias("make"), F.col("doc.model").alias("model"),
        F.col("doc.plant_name").alias("plant_name"), F.col("doc.trim").alias("trim"),
        F.col("doc.dealer.country_code").alias("country_code"),
        F.col("doc.configuration.navigation.capable").alias("navigation_capable"),
        F.col("doc.configuration.telematics.capable").alias("telematics_capable"),
        F.col("doc.invoice.currency_code").alias("currency_code"),
        F.col("doc.invoice.price.msrp").alias("msrp"),
        F.col("o.order_code").alias("order_code"), F.col("o.order_type").alias("order_type"),
        F.col("f.feature_code").alias("feature_code"), F.col("f.engineer_desc").alias("feature_desc"),
        F.col("f.family_desc").alias("family_desc"), F.col("f.group_type").alias("group_type"),
    )
    return written(flat, "build-features")


def build_feature_pivot(spark: SparkSession, base_dir: str, groups: Sequence[str] = FEATURE_GROUPS) -> DataFrame:
    """Latest document per vehicle; per listed group, the smallest feature description.

    The pivot is evaluated inside each row with array functions, so no
    explode, shuffle or pivot job is needed beyond picking the latest document.
    """
    d = table(spark, base_dir, "build_docs")
    latest = d.groupBy("vin_sk").agg(F.max_by("doc", "received_ts").alias("doc"))
    cols = []
    for g in groups:
        descs = F.transform(F.filter(F.coalesce(F.col("doc.features"), F.array()), lambda f: f["group_type"] == g),
                            lambda f: f["engineer_desc"])
        cols.append(F.array_min(descs).alias(g.lower()))
    return latest.select("vin_sk", F.col("doc.year").alias("year"), F.col("doc.model").alias("model"), *cols)
