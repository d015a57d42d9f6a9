"""Spark session configuration tuned for these jobs. None of the settings affect results."""

from pyspark.sql import SparkSession

LAUNCH_SETTINGS = {
    # Training and streaming rerun the same few query plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Skip capturing the Python call site for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied unless already set by ``spark-submit``. The first lets adaptive query execution split a
# skewed join even if that requires an extra shuffle.
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
}


def get_or_create_session(
    name: str, builder: SparkSession.Builder | None = None
) -> SparkSession:
    """Get or create a session. The launcher sets master, memory and ``spark.checkpoint.dir``."""
    builder = (builder or SparkSession.builder).appName(f"factorloom {name}")
    spark = builder.config(map=LAUNCH_SETTINGS).getOrCreate()
    for setting, value in SQL_DEFAULTS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
    return spark
