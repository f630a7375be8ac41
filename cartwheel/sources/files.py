"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def join_path(base: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base).rstrip("/"), *parts])


class Files:
    """Wrapper around the Hadoop FileSystem for ``root``. Never overwrites existing paths."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files in a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def delete(self, directory: str) -> None:
        """Recursively delete a directory. Use only on directories named and written by the current run."""
        self._system.delete(self._path(directory), True)

    def make_folder(self, directory: str) -> None:
        """Create a directory and any missing parents."""
        self._system.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file; fails if it exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file; fails if it exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory; fails if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise (
                FileExistsError(target)
                if self.exists(target)
                else OSError(f"cannot rename {source}")
            )
