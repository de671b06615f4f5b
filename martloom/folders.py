"""Directory and materialization helpers for the cluster's Hadoop-compatible shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """The scratch folder that all executors can reach: the session's ``spark.checkpoint.dir``.

    Only a local session may go without one, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="martloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_path: str | None) -> str:
    """Return ``output_path`` if provided, otherwise a unique path under the scratch root."""
    return (
        output_path.rstrip("/")
        if output_path
        else f"{get_scratch_root(spark)}/martloom-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch root so the result survives executor loss."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Prefer this to :func:`materialize` in loops and for the small side of a join.

    A checkpoint inherits its source plan's size estimate, and joins compound the error. Data read back from
    Parquet has accurate size statistics, so Spark broadcasts it if and only if it is small.
    """
    return ScratchTable(rows).rows


class ScratchTable:
    """A temporary Parquet table under the scratch root, dropped on exit when used as a context manager."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = Folder(spark, resolve_output_folder(spark, None))
        rows.write.parquet(self._folder.path)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def drop(self) -> None:
        """Delete the table's directory. ``rows`` must not be read afterwards."""
        self._folder._file_system.delete(self._folder._child(""), True)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info) -> None:
        self.drop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the length of a block. The lineage stays, so a lost executor's share is recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Folder:
    """A Hadoop FileSystem wrapper for listing paths and reading or writing small text files under a base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern. The pattern and results are relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def contains(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def has_subfolder(self, name: str) -> bool:
        return self._file_system.isDirectory(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of all files under a subfolder."""
        return self._file_system.getContentSummary(self._child(name)).getLength()

    def create_subfolder(self, name: str) -> None:
        self._file_system.mkdirs(self._child(name))

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._file_system.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()
