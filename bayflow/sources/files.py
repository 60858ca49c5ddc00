"""File operations for any Hadoop-compatible file system."""

import time

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the Spark session's configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path_type(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def has_interrupted_write(self, folder: str) -> bool:
        """Return whether a Spark write to ``folder`` crashed before completing.

        Output from its completed tasks is not visible, but Hadoop's committer will include it in the next write. A job
        that reads before appending must therefore commit those files first with an empty write.
        """
        return self.exists(f"{folder}/_temporary")

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths, sorted. They are fetched as a single string to avoid one JVM call per path."""
        fs, hadoop_path = self._locate(pattern)
        statuses = fs.globStatus(hadoop_path)
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )

    def names(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to ``folder``."""
        return [
            "/".join(path.split("/")[-1 - pattern.count("/") :])
            for path in self.glob(f"{folder}/{pattern}")
        ]

    def age_seconds(self, path: str) -> float:
        fs, hadoop_path = self._locate(path)
        return time.time() - fs.getFileStatus(hadoop_path).getModificationTime() / 1000

    def create_new(self, path: str) -> bool:
        """Create an empty file. Return False if the path already exists."""
        fs, hadoop_path = self._locate(path)
        return fs.createNewFile(hadoop_path)

    def remove_file(self, path: str) -> None:
        """Delete a file that the caller has just created, such as a lock file. Data files are never deleted."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, False)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(source)
        if not fs.rename(hadoop_path, self._path_type(target)):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
