"""Session settings and the shared working folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. When that setting is absent the
warehouse folder is used in local mode; on a cluster its absence is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings recommended for the jobs of this package. Adaptive execution
# coalesces small shuffle partitions, splits skewed ones and turns joins whose
# measured side is small into broadcast joins at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Target size of a shuffle partition after adaptive coalescing or splitting.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "revlens",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``shuffle_partitions`` is the upper bound adaptive execution starts from:
    size it as the largest shuffle's bytes divided by about 128 MB (a job
    that shuffles 10 TB, such as de-duplicating the order table on its pruned
    columns, needs about 80,000), so that every partition fits in executor
    memory without spilling. Most jobs here shuffle
    only partial aggregates, which adaptive execution coalesces to a few
    partitions; skewed partitions of joins and rebalanced writes are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and job state."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = spark.conf.get("spark.sql.warehouse.dir") + "/_revlens"
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, e.g. ``work_path(spark, "exports", "catalog")``."""
    return "/".join([shared_dir(spark), "revlens", *parts])


def run_id() -> str:
    """A fresh identifier for one run's output folder."""
    return uuid.uuid4().hex[:12]


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once into a new folder under the shared one and read back.

    What follows can read it several times, and Spark knows its size when it plans a join.
    """
    path = work_path(df.sparkSession, "steps", run_id())
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
