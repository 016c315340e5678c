"""Build a Spark session tuned for these jobs. All jobs also run on a user-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set before the session starts.
STARTUP_SETTINGS = {
    # Jobs share most of their generated code, but the default codegen cache is too small to hold it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every expression makes the wide reports slow to plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# These apply unless overridden by the cluster, spark-submit or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE use a shuffled hash join instead of a sort-merge join for facts and listings when every partition fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Workbooks and sheets are small, dense files; the default of 4 MB per file leaves cores idle.
    "spark.sql.files.openCostInBytes": "256k",
}
# Transferring an Arrow batch to Python holds several copies of it in memory, all outside the executor's heap.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the ``spark-submit`` master is used."""
    builder = SparkSession.builder.appName("hearthstat").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, DEFAULT_SETTINGS)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply any ``settings`` that are not already set on the session."""
    for key in settings.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, settings[key])
