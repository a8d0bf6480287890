"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MARKER_DIGITS = 10


class Storage:
    """Lists directories and manages marker files using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, resolved against the working directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, path: str) -> list[str]:
        """List a directory's sorted entry names, or a file's own name. Empty if the path is missing."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def modification_times(self, path: str) -> dict[str, int]:
        """Return each data file's modification time in epoch milliseconds, sorted by file name."""
        fs, hadoop_path = self._resolve(path)
        statuses = fs.listStatus(hadoop_path)
        mtimes = {
            status.getPath().getName(): status.getModificationTime()
            for status in statuses
        }
        return {
            name: mtimes[name]
            for name in sorted(mtimes)
            if not name.startswith(("_", "."))
        }

    def set_modification_time(self, path: str, mtime_ms: int) -> None:
        """Set a file's modification time in epoch milliseconds."""
        fs, hadoop_path = self._resolve(path)
        fs.setTimes(hadoop_path, mtime_ms, -1)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they are missing."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. The target must not already exist."""
        fs, hadoop_path = self._resolve(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def write_marker(self, path: str, text: str = "") -> None:
        """Create a marker file atomically by writing and renaming a temporary file."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_marker(self, path: str) -> str:
        """Read a marker file as text."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def numbered_markers(self, directory: str) -> list[str]:
        """Return the paths of the markers created by ``add_numbered_marker``, oldest first."""
        fs, pattern = self._resolve(f"{directory}/{'[0-9]' * _MARKER_DIGITS}")
        count = len(fs.globStatus(pattern) or ())
        return [f"{directory}/{index:0{_MARKER_DIGITS}}" for index in range(count)]

    def add_numbered_marker(self, directory: str, text: str) -> None:
        """Write a marker file named with the directory's next sequence number."""
        self.write_marker(
            f"{directory}/{len(self.numbered_markers(directory)):0{_MARKER_DIGITS}}",
            text,
        )

    @contextmanager
    def work_folder(self, parent: str, keep_on_error: bool = False) -> Iterator[str]:
        """Yield a unique temporary directory path under ``parent`` and delete it on exit.

        With ``keep_on_error``, the directory is kept on failure so a later run can recover from it.
        """
        temp_dir = f"{parent}/{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_dir)
        try:
            yield temp_dir
        except BaseException:
            if not keep_on_error:
                fs.delete(hadoop_path, True)
            raise
        fs.delete(hadoop_path, True)

    def session_folder(self, parent: str) -> str:
        """Create a directory under ``parent`` that is deleted when the application exits."""
        temp_dir = f"{parent}/{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return temp_dir

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
