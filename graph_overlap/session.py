"""A SparkSession configured the way these jobs are meant to run."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app: str = "graph_overlap",
    driver_memory: str | None = None,
    work_folder: str | None = None,
) -> SparkSession:
    """Session with adaptive execution, skew-join splitting and a UTC clock.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (a few hundred MB per partition); adaptive execution then coalesces
    small partitions and splits partitions of hot users in joins. Name a folder
    that all machines share in ``work_folder`` unless the cluster sets
    ``spark.checkpoint.dir``; intermediate tables are written there.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    if driver_memory:
        # Only takes effect when this call starts the JVM (local runs, tests).
        b = b.config("spark.driver.memory", driver_memory)
    if work_folder:
        b = b.config("spark.checkpoint.dir", work_folder)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
