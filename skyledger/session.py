"""SparkSession setup for the CLI."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Lets Spark delete a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing each column expression's Python call site dominates planning time for wide schemas.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together these let later batches and restarted streams reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    name: str = "skyledger", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings do not affect the library's results."""
    conf = SparkConf().setAll(list({**SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName(name).config(conf=conf).getOrCreate()
