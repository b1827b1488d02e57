"""Session helpers: building a local session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


_SHIPPED: dict[int, str] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (for the pandas-UDF steps).

    The package folder is zipped once per process and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = id(sc)
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="gearbox-pkg-"), "gearbox.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    _SHIPPED[key] = out


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "gearbox") -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE, Arrow, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
    ship_package(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs depend on for correct results."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext setting);
    jobs that write tables or checkpoints refuse to run without one, so nothing
    lands on a machine-local folder by accident.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "No checkpoint folder configured: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a shared location"
        )
    return d


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


def use_checkpoints(spark: SparkSession) -> None:
    """Make sure that there is a checkpoint folder.  Only a session whose tasks all run on this
    machine gets a temporary one; on a cluster its absence is an error."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        if spark.sparkContext.master.startswith("local") and not spark.sparkContext.master.startswith("local-cluster"):
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        else:
            checkpoint_root(spark)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new version of the table ``name`` under the checkpoint root, and
    read back.  Earlier versions stay until their owner removes them."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
