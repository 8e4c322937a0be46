"""Where jobs keep the tables they write for themselves.

Intermediate tables that cut lineage (a materialized star, numbered rows,
stream state) go under the shared folder the cluster names in
``spark.checkpoint.dir``. Every run takes a fresh sub-folder, so two runs
never write into each other's files and a lost executor only costs a
recomputation of its tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also registers it as the SparkContext's checkpoint folder so that
    ``DataFrame.checkpoint()`` writes there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of one job."""
    return f"{work_dir(spark)}/haunts/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder and read it back.

    The read-back plan has no lineage to the inputs, so later jobs neither
    recompute it nor depend on executors that held its shuffle files.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


class Workspace:
    """Tables that one run of one job writes for itself, in one fresh folder.

    ``write`` stores a table and reads it back, which cuts its lineage: a lost
    executor costs the tasks it ran, not the steps before. ``drop`` deletes a
    table once every step that reads it has been written, so a long job holds
    a few steps' tables on disk and not all of them. Shuffle files go as soon
    as the write that needed them has ended.
    """

    _CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession, name: str, root: str | None = None) -> None:
        """``root`` is a folder to take in place of the shared work folder, for tables that stay there."""
        self.spark = spark
        self.path = f"{root}/{name}-{uuid.uuid4().hex}" if root else fresh_dir(spark, name)
        self._before = spark.conf.get(self._CLEANUP, "false")

    def write(self, df: DataFrame, table: str) -> DataFrame:
        self.spark.conf.set(self._CLEANUP, "true")
        try:
            df.write.mode("error").parquet(f"{self.path}/{table}")
        finally:
            self.spark.conf.set(self._CLEANUP, self._before)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{table}")

    def drop(self, *tables: str) -> None:
        """Delete tables that this workspace has written."""
        jvm, conf = self.spark._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{table}")
            folder.getFileSystem(conf).delete(folder, True)


def side_by_side(actions: Mapping[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions from separate threads so their jobs share the cluster.

    Spark schedules jobs submitted from several threads concurrently; small
    independent writes then overlap instead of running one after another.
    """
    if len(actions) <= 1:
        return {k: f() for k, f in actions.items()}
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = {k: pool.submit(f) for k, f in actions.items()}
        return {k: fut.result() for k, fut in futures.items()}
