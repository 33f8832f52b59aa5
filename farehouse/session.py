"""Spark session setup for command-line runs, and a helper to run independent jobs concurrently."""

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this bytecode size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Output is committed by renaming its directory, so no _SUCCESS marker is needed.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` adds to and overrides them."""
    builder = SparkSession.builder.appName("farehouse")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def local_settings(cores: int | str = "*", memory_gb: int = 4) -> dict[str, str]:
    """Return settings for a local-mode session, with the JVM tuned for throughput."""
    jvm_options = f"-Xms{memory_gb}g -XX:+UseParallelGC"
    if sys.platform == "linux":
        jvm_options += " -XX:+UseTransparentHugePages"
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": f"{memory_gb}g",
        "spark.driver.extraJavaOptions": jvm_options,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
    }


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, so that straggler tasks do not leave the cluster idle.

    Every step runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
