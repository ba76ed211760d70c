"""File operations that DataFrame readers and writers lack, for any file system that Spark supports."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        ]

    def walk(self, location: str, ending: str) -> Iterator[tuple[str, int, int]]:
        """Yield (path, modification time in ms, size) for each file with suffix `ending` at or under `location`."""
        entries = self._fs.listStatusIterator(self._path(location))
        while entries.hasNext():
            entry = entries.next()
            path = entry.getPath().toString()
            if entry.isDirectory():
                yield from self.walk(path, ending)
            elif path.endswith(ending):
                yield path, entry.getModificationTime(), entry.getLen()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Move a file or folder. Raises `FileExistsError` if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def make_temporary_folder(self, path: str) -> None:
        """Create a folder that is deleted when the application exits."""
        self._fs.mkdirs(self._path(path))
        self._fs.deleteOnExit(self._path(path))
