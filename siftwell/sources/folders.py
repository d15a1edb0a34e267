"""File system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, folder = _resolve_hadoop_path(spark, path)
    if not fs.exists(folder):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(folder))


def contains_data(spark: SparkSession, path: str) -> bool:
    """Return whether a folder contains anything besides Spark's hidden marker and log files."""
    fs, data_glob = _resolve_hadoop_path(spark, f"{path}/[!_.]*")
    return bool(fs.globStatus(data_glob))


def create(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, folder = _resolve_hadoop_path(spark, path)
    fs.mkdirs(folder)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, marker = _resolve_hadoop_path(spark, path)
    fs.createNewFile(marker)


class ManagedFolder:
    """A new, uniquely named folder. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._file_system, self._folder = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._folder)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._folder, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._folder)
