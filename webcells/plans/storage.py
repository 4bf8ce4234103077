"""Durable, restartable table writes for jobs.

A job run owns one folder, ``<root>/<job>/<run_id>``. Each stage is written
into a fresh attempt folder, ``<stage>/attempt-<id>``, through Spark's file
commit protocol, which publishes the files and then a ``_SUCCESS`` marker.
A stage with a committed attempt is complete: a rerun with the same
``run_id`` reads it instead of recomputing, so a job stopped mid-way resumes
from its last completed stage. Writes never replace existing files, and an
interrupted attempt is left as it is. Reading each stage back also cuts the
lineage of iterative jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from webcells.session import work_root


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds Spark's ``_SUCCESS`` commit marker."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """Number of the last batch that a stream with this checkpoint folder completed."""
    fs, commits = _hadoop_path(spark, checkpoint.rstrip("/") + "/commits")
    if not fs.exists(commits):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(commits)]
    return max((int(name) for name in names if name.isdigit()), default=None)


def read_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``source`` as a stream: a folder, a glob or a single file."""
    if path_exists(spark, source) and not is_directory(spark, source):
        # A single file is read through a glob, which lets the file source
        # take its parent folder as the base path.
        source = source[:-1] + "[" + source[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


class JobRun:
    """Folder of one job run, with committed, resumable stages."""

    def __init__(self, spark: SparkSession, job: str, run_id: str | None = None,
                 root: str | None = None):
        self.spark = spark
        self.run_id = run_id or uuid.uuid4().hex
        self.dir = f"{(root or work_root(spark)).rstrip('/')}/{job}/{self.run_id}"

    def path(self, stage: str) -> str:
        """Folder of a stage; its attempts live inside."""
        return f"{self.dir}/{stage}"

    def new_attempt(self, stage: str) -> str:
        """A fresh folder for one attempt at writing ``stage``."""
        return f"{self.path(stage)}/attempt-{uuid.uuid4().hex}"

    def committed(self, stage: str) -> str | None:
        """Folder of the stage's committed attempt, or None."""
        fs, hpath = _hadoop_path(self.spark, self.path(stage))
        if not fs.exists(hpath):
            return None
        attempts = sorted(str(st.getPath().toString()) for st in fs.listStatus(hpath) if st.isDirectory())
        for attempt in attempts:
            if is_committed(self.spark, attempt):
                return attempt
        return None

    def done(self, stage: str) -> bool:
        return self.committed(stage) is not None

    def read(self, stage: str) -> DataFrame:
        attempt = self.committed(stage)
        if attempt is None:
            raise FileNotFoundError(f"stage {stage} of {self.dir} has no committed attempt")
        return self.spark.read.parquet(attempt)

    def stage(self, stage: str, build: Callable[[], DataFrame],
              partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``build()`` as stage ``stage`` unless already committed; read it back."""
        if not self.done(stage):
            writer = build().write
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(self.new_attempt(stage))
        return self.read(stage)
