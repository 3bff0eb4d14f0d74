"""Build a Spark session tuned for these jobs. The jobs also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # One workflow compiles several hundred stages, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Map data is concentrated in towns, so splitting skewed join partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show every partition is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
}
# The streaming jobs accept arbitrarily late rows, so their state must be able to grow beyond the heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``settings``, which override ``STARTUP_CONFIG``.

    ``DEFAULT_CONFIG`` applies only to keys that neither ``settings`` nor the cluster sets.
    """
    spark = (
        SparkSession.builder.appName("terranest")
        .config(map={**STARTUP_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
