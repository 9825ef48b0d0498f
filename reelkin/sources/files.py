"""Lightweight metadata operations on any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from reelkin.errors import StorageError


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of `df`, using Spark's file listing without copying it into Python."""
    return df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df._jdf.inputFiles())).alias("uri")
    )


class SharedPath:
    """A path on HDFS, an object store or a mounted disk, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*", last: int | None = None) -> list[str]:
        """Return the sorted names in this directory that match a glob, optionally only the final `last` entries."""
        statuses = self._fs.globStatus((self / pattern)._path) or []
        start = 0 if last is None else max(len(statuses) - last, 0)
        return [
            statuses[index].getPath().getName() for index in range(start, len(statuses))
        ]

    def hidden_names(self, suffix: str) -> list[str]:
        """Return the names ending in `suffix` that Spark skips as hidden, for this file or this directory's entries."""
        if not self._fs.isFile(self._path):
            return self.names(f"[_.]*{suffix}")
        return [
            name
            for name in [self._path.getName()]
            if name.startswith(("_", ".")) and name.endswith(suffix)
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def create(self, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        """Rename this file to `target`, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise StorageError(f"cannot create {target}")

    def remove(self) -> None:
        """Recursively delete a directory. Intended only for scratch directories created by this process."""
        self._fs.delete(self._path, True)
