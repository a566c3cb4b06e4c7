"""Spark session settings and lineage helpers shared by every job."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution (runtime join strategy, partition
# coalescing and skew-join splitting), UTC dates and Arrow transfer for pandas steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "vitrine", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, taken from ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage, so it has to be configured. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="vitrine-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


class WrittenTables(NamedTuple):
    """Folders that `materialize` wrote in a `temporary_tables` block."""

    temporary: list[str]
    lasting: list[str]


_written: ContextVar[WrittenTables | None] = ContextVar("written", default=None)


def remove_tables(spark: SparkSession, folders: list[str]) -> None:
    """Remove tables that `materialize` wrote, named by the block that they were written in."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    for folder in folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(hadoop).delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[WrittenTables]:
    """Remove the tables that `materialize` writes inside the block when it ends or fails.

    Results are lazy, so write or collect them inside the block. A table written with
    ``lasting=True`` stays; the block's value lists it, so `remove_tables` can take it later.
    Nothing but folders made by `materialize` is removed.
    """
    tables = WrittenTables([], [])
    token = _written.set(tables)
    try:
        yield tables
    finally:
        _written.reset(token)
        remove_tables(spark, tables.temporary)


def materialize(df: DataFrame, lasting: bool = False, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return the table read back.

    Used where a result is read by several later steps, or where later steps need a
    stable, deterministic input (for example range partitioning). The plan runs once:
    unlike an RDD checkpoint, which computes the plan a second time to write it unless
    it is cached, the write is the only job. Later steps read a plain Parquet table, so
    they get column pruning and the table's size for their join strategy, and a lost
    executor recomputes nothing before this point. Each call writes a folder of its own,
    which stays unless the call is made in a `temporary_tables` block and not ``lasting``.
    ``partition_by`` names a column whose values get folders of their own.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/vitrine-tables/{uuid.uuid4().hex}"
    if tables := _written.get():
        (tables.lasting if lasting else tables.temporary).append(folder)
    df.write.mode("errorifexists").parquet(folder, partitionBy=partition_by)
    # The schema is known, so the read needs no job to collect it from the file footers.
    return spark.read.schema(df.schema).parquet(folder)


def lookup_table(df: DataFrame, most_rows: int = 1 << 20) -> DataFrame:
    """Write a narrow table and have joins send it to every task, if it has at most ``most_rows`` rows.

    The large side of the join then stays where it is. Without this, its rows are shuffled
    before the size of a computed table is known.
    """
    table = materialize(df)
    return F.broadcast(table) if table.count() <= most_rows else table
