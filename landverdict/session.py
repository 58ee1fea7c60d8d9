"""Spark session settings the library relies on."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    # all timestamps in the registers are UTC
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # checkpoint files of tables no longer referenced are removed by Spark itself
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "landverdict", master: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage before a table is read twice (e.g. by a self-join).

    With a shared ``spark.checkpoint.dir`` the table is checkpointed there, so
    a lost executor does not force the whole upstream plan to rerun; without
    one it is persisted to memory and disk and recomputed from lineage if lost.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        spark.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
