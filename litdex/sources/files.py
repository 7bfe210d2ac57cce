"""Hadoop FileSystem wrappers for file operations that PySpark does not expose."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystemPath:
    """A path on any Hadoop-compatible file system, resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = _to_hadoop_path(spark, path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._system.makeQualified(self._path).toString()

    def parquet_rows(self) -> int:
        """Return the row count from the Parquet file's footer."""
        jvm = self._spark.sparkContext._jvm
        hadoop_conf = self._system.getConf()
        input_file = getattr(
            jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(self._path, hadoop_conf)
        options = (
            getattr(jvm, "org.apache.parquet.HadoopReadOptions")
            .builder(hadoop_conf)
            .build()
        )
        reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file, options
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def total_bytes(self) -> int:
        """Return the size of the file, or the recursive size of the folder, in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self) -> dict[str, str]:
        """Return the folder's entries as a name-to-path mapping, excluding hidden and metadata files."""
        paths = (status.getPath() for status in self._system.listStatus(self._path))
        paths_by_name = {path.getName(): path.toString() for path in paths}
        return {
            name: paths_by_name[name]
            for name in sorted(paths_by_name)
            if not name.startswith(("_", "."))
        }

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path)

    def has_matches(self) -> bool:
        """Return whether the path, treated as a glob pattern, has any matches."""
        return bool(self._system.globStatus(self._path))

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to(self, path: str) -> None:
        """Rename the file to ``path``, failing if the target already exists."""
        target = _to_hadoop_path(self._spark, path)
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise FileExistsError(path)


class TemporaryFolder(FileSystemPath):
    """A uniquely named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/litdex-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def _to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
