"""Small-file I/O, directory listing and renames on any file system Spark is configured for."""

import re
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession

# Spark's readers skip files and folders whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A folder accessed through the Hadoop FileSystem API, supporting local, HDFS and object store paths.

    A ``name`` argument may be a nested relative path or an absolute path on the same file system.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(self._settings)
        self._path = self._files.makeQualified(self._hadoop_path(path))

    def _at(self, name: str):
        return self._hadoop_path(self._path, name)

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def __str__(self) -> str:
        return self._path.toString()

    def uri(self) -> str:
        """Return the folder's fully qualified, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def address(self) -> str:
        """Return the folder's address in `task_files` format. Unlike `uri`, this applies no Unicode normalization."""
        prefix, path = re.fullmatch(r"(?s)([^/]*(?://[^/]*)?)(.*)", str(self)).groups()
        return prefix + quote(path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file."""
        return self._files.isFile(self._at(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if subfolder not in self:
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Write to a hidden temporary file and rename it, so readers never see a partial write."""
        target = self._at(name)
        temp_path = self._hadoop_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was written by another job")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. This is a no-op if the target exists, which makes the move idempotent."""
        target = self._at(new_name)
        if not self._files.exists(target):
            self._files.mkdirs(target.getParent())
            if not self._files.rename(
                self._at(name), target
            ) and not self._files.exists(target):
                raise OSError(f"{name} could not be moved to {target.toString()}")
