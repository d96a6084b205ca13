"""Where intermediate and output tables live.

Jobs that cut lineage or write a table put it in the shared folder that the
cluster names in ``spark.checkpoint.dir``, or else in the checkpoint folder set
on the Spark context. Only a session on one machine may do without either; its
tables go below the warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "graph_overlap_work"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables of this session."""
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base and context.master.startswith("local"):
        base = spark.conf.get("spark.sql.warehouse.dir")
    if not base:
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    return f"{base.rstrip('/')}/{_WORK_SUBDIR}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under :func:`work_dir` for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back.

    Reading the written table back cuts the lineage: later stages start from
    the files instead of recomputing the plan, and a lost executor only costs
    the re-read of its files.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpointed(df: DataFrame, name: str = "state") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    Used to cut lineage between rounds of iterative jobs. Unlike
    ``DataFrame.checkpoint()``, which carries the size estimate of the plan it
    replaced, a table read back is estimated from its files, so estimates do
    not compound from round to round.
    """
    spark = df.sparkSession
    return write_table(df, fresh_path(spark, name))


def stored_by(df: DataFrame, column: str | list[str], name: str = "stored") -> DataFrame:
    """Write ``df`` as a table bucketed by ``column`` (one or several) in the shared folder and read it back.

    Rows with the same ``column`` lie in one bucket, so joins and groupings by
    it read the table where it is: only the other side is shuffled. Worth it for
    a table that several steps or rounds look up by the same key.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = [column] if isinstance(column, str) else column
    writer = df.repartition(buckets, *columns).write.bucketBy(buckets, columns).sortBy(columns)
    writer.option("path", path).saveAsTable(table, format="parquet")
    return spark.table(table)


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` and let the catalog's table ``name`` stand for it from now on.

    Readers of the table see the new output at once. Files of an earlier run
    stay for those who still read them; the library never deletes them.
    """
    spark = df.sparkSession
    df.write.option("path", fresh_path(spark, name)).mode("overwrite").saveAsTable(name, format="parquet")
    return spark.table(name)


def join_parts(spark: SparkSession, folder: str) -> None:
    """Turn the part files that this run wrote into ``folder`` into one file, in the order of their names.

    A file system that can link files together (HDFS) moves no data; elsewhere
    the bytes are copied through a small buffer.
    """
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    files = hadoop.fs.Path(folder).getFileSystem(conf)
    parts = sorted((p for p in files.listStatus(hadoop.fs.Path(folder)) if p.getPath().getName().startswith("part-")), key=lambda p: p.getPath().getName())
    parts = [p.getPath() for p in parts if p.getLen()] or [p.getPath() for p in parts[:1]]
    if len(parts) < 2:
        return
    others = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(parts) - 1)
    for i, part in enumerate(parts[1:]):
        others[i] = part
    try:
        files.concat(parts[0], others)
        return
    except UnsupportedOperationException:
        pass
    joined = hadoop.fs.Path(folder, "_joined")
    out = files.create(joined, False)
    for part in parts:
        piece = files.open(part)
        hadoop.io.IOUtils.copyBytes(piece, out, conf, False)
        piece.close()
    out.close()
    for part in parts:
        files.delete(part, False)
    files.rename(joined, parts[0])


class Rounds:
    """The state of an iterative job: one written table per round, of which only the newest is kept."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name, self._last = spark, name, None

    def write(self, df: DataFrame) -> DataFrame:
        """Write a round's state, then remove the table of the round before, from which it was made."""
        path = fresh_path(self._spark, self._name)
        table = write_table(df, path)
        if self._last:
            old = self._spark._jvm.org.apache.hadoop.fs.Path(self._last)
            old.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(old, True)
        self._last = path
        return table
