"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, spark_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the ``spark-submit`` setting applies."""
    builder = (
        SparkSession.builder.appName("reviewtone")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Recording the Python call site costs a dozen JVM calls per column operation.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=spark_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
