"""SparkSession builders for the jobs. The library also works with any caller-provided session."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A scoring plan generates about as many classes as the default codegen cache holds (100), which would force
    # recompilation on every run or micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column doubles the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session() -> SparkSession:
    """Get or create a session on the cluster configured through spark-submit."""
    return (
        SparkSession.builder.appName("monthcast").config(map=SPARK_CONFIG).getOrCreate()
    )


def build_local_session(
    cores: int | str = "*", memory: str = "4g", shuffle_partitions: int = 8
) -> SparkSession:
    """Get or create a local session tuned for throughput."""
    local_config = {
        "spark.sql.shuffle.partitions": shuffle_partitions,
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": f"-Xms{memory} -XX:+UseParallelGC",
    }
    builder = SparkSession.builder.appName("monthcast").master(f"local[{cores}]")
    return builder.config(map=SPARK_CONFIG | local_config).getOrCreate()
