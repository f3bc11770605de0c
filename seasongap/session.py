"""Spark session setup with defaults tuned for this project's jobs."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs rerun plans whose generated classes overflow the default cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming jobs accept arbitrarily late data, so state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` options override the defaults."""
    conf = SparkConf().setAppName("seasongap").setAll(list((settings or {}).items()))
    active_conf = SparkContext.getOrCreate(conf).getConf()
    defaults = {
        key: value
        for key, value in DEFAULT_SETTINGS.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()
