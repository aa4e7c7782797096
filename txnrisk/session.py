"""SparkSession setup and the configuration that the jobs depend on."""

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Splitting a skewed join partition is worth an extra shuffle afterwards.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # When one side's partitions are small, a shuffled hash join is faster than a sort-merge join on long string keys.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterations and batches repeat the same stages; omitting the stage id lets them reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # By default partition discovery runs one task per daily folder, and that overhead exceeds the listing time.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Spark's default INT96 encoding prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state has no watermark to bound it, so it is kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Kept separate because these settings could affect other workloads in a shared session.
OWN_SESSION_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # One micro-batch generates more classes than the default 100-entry codegen cache can retain for the next.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure_session(
    spark: SparkSession, settings: dict[str, str] = RUNTIME_SETTINGS
) -> SparkSession:
    """Apply settings to a running session without overriding any that are already set."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    app_name: str = "txnrisk", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource configuration come from `settings` or spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    return configure_session(spark, RUNTIME_SETTINGS | OWN_SESSION_SETTINGS)


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration and isolated temporary views."""
    cloned = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            cloned.conf.set(name, value)
    return cloned
