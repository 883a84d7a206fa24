"""Session factory and shared scratch locations.

Jobs that write tables, files or streaming checkpoints need a folder every
executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``; it is read from the running session. Only a local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A point lookup on a bucketed table reads one bucket only when the
    # scan is allowed to stay bucketed.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # min/max/count without grouping come from Parquet footers.
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cardwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Settings that may change on a running session."""
    for key in ("spark.sql.sources.bucketing.autoBucketedScan.enabled",
                "spark.sql.parquet.aggregatePushdown"):
        spark.conf.set(key, DEFAULT_CONF[key])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide scratch folder (``spark.checkpoint.dir``).

    When the setting is absent a local session gets a new temporary folder
    and records it in the session; a cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that stage tables or "
                "checkpoints need a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="cardwise-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{shared_root(spark)}/cardwise/{purpose}-{uuid.uuid4().hex[:12]}"


def scratch_database(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named database stored under the shared folder."""
    name = f"{purpose}_{uuid.uuid4().hex[:10]}"
    location = scratch_path(spark, f"db-{purpose}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint (a lost executor only
    costs re-reading files) but computes the input once, where
    ``DataFrame.checkpoint`` computes it a second time to write it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
