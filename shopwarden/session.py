"""Spark session creation and configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings required for correct results.
REQUIRED_SETTINGS = {
    # Use UTC for all date and time calculations.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# These only affect performance, so existing session values take precedence.
TUNING_SETTINGS = {
    # Let adaptive query execution split skewed join partitions, even if that adds a shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Defaults that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A long-running stream would otherwise retain checkpoints from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply required settings and tuning defaults to a session. Called by every source and sink."""
    defaults = {
        k: v for k, v in TUNING_SETTINGS.items() if spark.conf.get(k, None) is None
    }
    for key, value in (defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def build_session(
    name: str = "shopwarden", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())
