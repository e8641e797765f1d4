"""Directory and file operations on any file system in the session's Hadoop configuration."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(sc._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._array_text = getattr(
            sc._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        self._fs = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())
        self.root = self._fs.makeQualified(self._path(root)).toString()
        self._own: set[str] = set()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern under the root."""
        paths = self._paths_of(self._fs.globStatus(self._path(pattern)))
        if not paths:
            return []
        # Fetch the listing as one string; iterating over it would take several JVM calls per path.
        listing = self._array_text(paths).removeprefix("{").removesuffix("}")
        return sorted(
            self.root + suffix for suffix in f",{listing}".split(f",{self.root}")[1:]
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def count_files(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getFileCount()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target_path = self._path(target)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._path(source), target_path
        ):
            raise OSError(
                f"cannot move {source} to {target}; is another job writing there?"
            )
        self.claim(
            target + folder.removeprefix(source) for folder in self._release(source)
        )

    def claim(self, folders: Iterable[str]) -> None:
        """Mark directories the caller just created as owned. Only these can be deleted."""
        self._own.update(folders)

    def remove_own(self, below: str) -> None:
        """Delete the owned directories currently at or under the path ``below``."""
        for folder in self._release(below):
            self._fs.delete(self._path(folder), True)

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _release(self, path: str) -> set[str]:
        released = {
            folder for folder in set(self._own) if f"{folder}/".startswith(f"{path}/")
        }
        self._own -= released
        return released
