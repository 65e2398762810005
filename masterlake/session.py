"""A Spark session tuned for these jobs. The jobs also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    # Rules generate hundreds of column expressions. Recording a Python call site for each slows query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Tables in a run share most of their generated code, so a shared class loader avoids recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Extracts are small files, while text-heavy Parquet files decompress to many times their size. A low open cost
    # packs many extracts into one task and still splits the Parquet files across tasks.
    "spark.sql.files.openCostInBytes": str(256 * 2**10),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Entries in ``conf`` extend and override the library defaults."""
    return (
        SparkSession.builder.appName("masterlake")
        .config(map=_DEFAULT_SPARK_CONF | dict(conf or {}))
        .getOrCreate()
    )
