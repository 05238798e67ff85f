"""Small files and folders on the session's storage, reached through Hadoop's file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Storage:
    """Lists, reads, writes and moves files wherever Spark can read and write them."""

    def __init__(self, spark: SparkSession):
        self._jvm, self._conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def _at(self, path: str):
        hadoop = self._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop.getFileSystem(self._conf), hadoop

    def names(self, folder: str) -> list[str]:
        """Names in a folder, sorted; none if it is absent."""
        fs, path = self._at(folder)
        return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []

    def read(self, path: str) -> str:
        fs, file = self._at(path)
        stream = fs.open(file)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(self, path: str, text: str) -> None:
        """Write a small file that others see complete or not at all."""
        folder, _, name = path.rpartition("/")
        fs, draft = self._at(f"{folder}/.{name}.draft")
        stream = fs.create(draft, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(draft, self._at(path)[1]):
            raise OSError(f"could not write {path}")

    def move_files(self, source: str, target: str) -> None:
        """Move a folder's files into another folder; files that an earlier attempt moved are there already."""
        fs, _ = self._at(source)
        for name in self.names(source):
            if not name.startswith((".", "_")) and not fs.rename(self._at(f"{source}/{name}")[1], self._at(f"{target}/{name}")[1]):
                raise OSError(f"could not move {source}/{name} to {target}")

    def remove(self, path: str) -> None:
        """Delete a file or folder; only for what the caller wrote itself in this run."""
        fs, own = self._at(path)
        fs.delete(own, True)
