"""A Spark session with the settings these jobs are designed for.

Settings given at launch (``spark-submit --conf``, the builder) win; the
others are set on the session. Adaptive query execution
coalesces small shuffle partitions, splits skewed join partitions and turns a
join into a broadcast only when the measured side is small. UTC keeps dates
derived from timestamps the same on every machine. Streaming state lies in
RocksDB, outside the executors' heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app_name: str = "quantpanel") -> SparkSession:
    """The active session (or a new one) with the recommended settings filled in."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    launched = spark.sparkContext.getConf()
    for key, value in RECOMMENDED.items():
        if not launched.contains(key):
            spark.conf.set(key, value)
    return spark


__all__ = ["RECOMMENDED", "get_session"]
