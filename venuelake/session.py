"""Helpers for configuring a Spark session and running steps concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE splits skewed join partitions at runtime; see operators.relational.lookup.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Pages and payloads compress well and are expensive to parse, so spread even small shuffles across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Jobs run hundreds of small stages, and streams rerun them for every micro-batch. Cache the generated
    # code so it compiles once, and disable the per-session class loader, which only Spark Connect needs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column operation slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_THREADS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("venuelake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Cache these classes as attributes to avoid a JVM lookup for every function call when building plans.
    for class_name in (
        "org.apache.spark.sql.functions",
        "PythonSQLUtils",
        "PythonUtils",
    ):
        setattr(spark._jvm, class_name, getattr(spark._jvm, class_name))
    return spark


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so stragglers do not leave cores idle. Return the results in order."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(min(len(steps), _MAX_THREADS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
