"""Scratch storage in the cluster's shared directory, so that intermediate results survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from scorebox.sources.filesystem import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. Data written there is kept until the application ends."""
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    return f"{_get_app_scratch_folder(spark.sparkContext, shared_dir)}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_app_scratch_folder(sc: SparkContext, shared_dir: str | None) -> str:
    parent_dir = shared_dir or sc.getCheckpointDir()
    if not parent_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        parent_dir = tempfile.gettempdir()
    scratch_dir = f"{parent_dir.rstrip('/')}/scorebox-{uuid.uuid4().hex}"
    FileSystem(SparkSession.active(), scratch_dir).make_temporary_folder(scratch_dir)
    return scratch_dir


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory if the session has none, so that MLlib can truncate lineage during long fits."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Eagerly write `rows` to scratch storage as Parquet and read them back.

    This truncates the lineage, enables column pruning downstream, and gives the planner accurate size statistics, so
    that it broadcasts the result only if it is small.
    """
    path = path or new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Workspace:
    """A scratch directory for a single job, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "work")

    def materialize(self, rows: DataFrame) -> DataFrame:
        return materialize(rows, f"{self._folder}/{uuid.uuid4().hex}")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        FileSystem(self._spark, self._folder).remove(self._folder)
