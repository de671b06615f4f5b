"""SparkSession builder with the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# None of these settings affects results. They are only defaults: cluster configuration takes precedence.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    conf = SparkConf().setAll(list((settings or {}).items()))
    if master:
        conf.setMaster(master)
    # Configuration passed to spark-submit is only visible once the JVM has started.
    SparkContext._ensure_initialized(conf=conf)
    submit_conf = SparkConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not submit_conf.contains(key):
            conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
