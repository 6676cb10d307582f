"""File system utilities that Spark's readers do not provide, for any Hadoop-compatible store."""

import time
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Spark writes this marker to the output folder once every task of a write has committed.
_SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def child(folder: str, name: str) -> str:
    """Join `name` onto a folder path or URI."""
    return f"{str(folder).rstrip('/')}/{name}"


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a folder."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isDirectory(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed write."""
    return exists(spark, child(folder, _SUCCESS_MARKER))


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Count the files under `folder`, excluding its `_SUCCESS` marker."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getFileCount() - is_complete(spark, folder)


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`, for code that does not use Spark's default file system."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Set modification times in `folder` to increase in file name order, on stores that support it."""
    fs, path = _get_fs_and_path(spark, folder)
    file_paths = sorted(
        (status.getPath() for status in fs.listStatus(path)), key=str, reverse=True
    )
    now = int(time.time())
    for age_seconds, file_path in enumerate(file_paths):
        fs.setTimes(file_path, 1000 * (now - age_seconds), -1)


class ManagedFolder:
    """A folder created by this application. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._system, self._path = _get_fs_and_path(spark, location)
        if self._system.exists(self._path):
            raise FileExistsError(location)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


class ScratchFolder(ManagedFolder):
    """A uniquely named temporary folder under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, child(parent, f"scratch-{uuid.uuid4().hex}"))
        self._system.deleteOnExit(self._path)
