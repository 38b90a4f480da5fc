"""File operations that Spark does not expose, implemented with the Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def list_scan_files(scan: DataFrame) -> DataFrame:
    """Return the ``url`` of each input file of a scan, including empty files. The listing stays in the JVM."""
    spark = scan.sparkSession
    urls = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        urls, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).toDF("url")


class FileSystem:
    """A wrapper around the Hadoop file system for a directory: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._client = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._client.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._client.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return sorted(
            status.getPath().toString()
            for status in self._client.globStatus(self._path(pattern)) or ()
        )

    def last_matching(self, pattern: str) -> str | None:
        """Return the last path that :meth:`matching` would list, without fetching the others from the JVM."""
        statuses = self._client.globStatus(self._path(pattern))
        return statuses[-1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._client.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes, overwrite: bool = False) -> None:
        """Write a file. Raises if the file already exists, unless ``overwrite`` is set."""
        stream = self._client.create(self._path(path), overwrite)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises if the file already exists."""
        parent_dir = path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.draft-{uuid4().hex}"
        self.create(temp_path, text.encode())
        if self.exists(path) or not self._client.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(path)

    def temporary_folder(self, parent_dir: str, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named directory that is deleted on application exit, unless removed earlier."""
        path = self._client.makeQualified(
            self._path(f"{parent_dir}/{prefix}-{uuid4().hex}")
        )
        self._client.mkdirs(path)
        self._client.deleteOnExit(path)
        return TemporaryFolder(self._client, path)


class TemporaryFolder:
    """A directory created by :meth:`FileSystem.temporary_folder`. This library never deletes anything else."""

    def __init__(self, client, path):
        self._client = client
        self._path = path
        self.location: str = path.toString()

    def remove(self) -> None:
        self._client.delete(self._path, True)
        self._client.cancelDeleteOnExit(self._path)
