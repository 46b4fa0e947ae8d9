"""SparkSession helpers with defaults tuned for this library. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE regenerates the full plan description after every stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
    # Let repeated stages, as in streams and graph algorithms, reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

LOCAL_MODE_CONF = {
    "spark.sql.shuffle.partitions": "8",
    # Split inputs of only a few megabytes into enough partitions to use every core.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a local directory on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Skip the .crc sidecar files on local disk; Parquet has its own checksums.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def get_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("spokehouse").config(map=SPARK_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_MODE_CONF)
    return builder.config(map=dict(extra_conf or {})).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session on the same cluster with the config of ``spark`` but none of its temp views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
