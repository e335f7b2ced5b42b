"""Shared scratch storage, and staging and caching helpers that tolerate executor loss."""

import re
import tempfile
import uuid
import warnings
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from indexframe.session import is_local


class SharedPath:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self.path = self._path_class(path)
        self.system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        return self.system.isFile(self.path)

    def is_folder(self) -> bool:
        return self.system.isDirectory(self.path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.system.getContentSummary(self.path).getLength()

    def uri(self) -> str:
        return self.system.makeQualified(self.path).toString()

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.is_folder():
            return []
        return sorted(
            status.getPath().getName() for status in self.system.listStatus(self.path)
        )

    def find(self, pattern: str) -> list[str]:
        """Recursively list the files under this directory whose names match a glob pattern."""

        def glob_status(glob: str) -> Sequence:
            return self.system.globStatus(self._path_class(glob)) or []

        dir_glob = re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", self.uri())
        paths = []
        while len(glob_status(f"{dir_glob}/*")):
            statuses = glob_status(f"{dir_glob}/{pattern}")
            paths += [
                status.getPath().toString() for status in statuses if status.isFile()
            ]
            dir_glob += "/*"
        return paths

    def read_text(self) -> str:
        stream = self.system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self.path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self.system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.system.exists(self.path) or not self.system.rename(
            temp_path, self.path
        ):
            raise FileExistsError(f"another writer created {self.uri()} first")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of ``df``, without copying the list into Python."""
    spark = df.sparkSession
    uris = spark._jsparkSession.createDataset(
        spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            df._jdf.inputFiles()
        ),
        spark._jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    return DataFrame(uris.toDF(), spark).selectExpr(
        "url_decode(replace(replace(value, ':///', ':/'), '+', '%2B')) AS path"
    )


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared folder that ``spark.checkpoint.dir`` names.

    Only a session on one machine may fall back to a temporary folder, because executors
    elsewhere could not reach it. A ``file:`` folder may be a shared mount, so it only warns.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        if checkpoint_dir.startswith("file:") and not is_local(spark):
            warnings.warn(
                f"{checkpoint_dir} must be the same shared mount on every machine"
            )
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="indexframe-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in the shared scratch directory and read it back.

    Besides truncating the lineage, this gives Spark accurate size statistics, so that later
    joins broadcast the result only if it is small and can split skewed partitions otherwise.
    The staged files are deleted when the application exits.
    """
    spark = frame.sparkSession
    staging_dir = new_scratch_path(spark, "staged")
    frame.write.parquet(staging_dir)
    shared_path = SharedPath(spark, staging_dir)
    shared_path.system.deleteOnExit(shared_path.path)
    return spark.read.schema(frame.schema).parquet(staging_dir)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block; lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
