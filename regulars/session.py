"""SparkSession builders with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One brand can hold a third of all rows; splitting that skewed partition is worth a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Scorecards are built from hundreds of expressions, and loops reuse the same generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster specified by spark-submit."""
    spark_conf = {**DEFAULT_SPARK_CONF, **(conf or {})}
    return SparkSession.builder.appName("regulars").config(map=spark_conf).getOrCreate()


def build_local_session(
    cores: int, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with partitions sized to use all cores on small datasets."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_conf, **(conf or {})})
