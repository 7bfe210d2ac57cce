"""A data source that maps each ``(folder, file_name, file_text)`` row to one text file.

Spark's built-in sources generate their own file names and skip those starting with ``.`` or ``_``.
Here, each task attempt writes to its own folder and commits by renaming the finished files into the
job's staging folder. Retries are idempotent, as they overwrite those files with the same content.
The job commits by renaming the staged folders to their final paths. This requires a file system
that PyArrow can open and that supports folder renames, such as a shared mount or HDFS.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    octet_length,
    raise_error,
    when,
)
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from litdex.shipping import ship_package
from litdex.sources.files import FileSystemPath

_COLUMNS = ("folder", "file_name", "file_text")
_MAX_NAME_BYTES = 255
_FILES_PER_TASK = 2_048
_FILES_PER_BATCH = 128


def is_valid_file_name(name: Column) -> Column:
    """Return whether ``name`` is a valid file name with no directory component."""
    return octet_length(name).between(1, _MAX_NAME_BYTES) & ~name.rlike(
        r"[/\x00]|\A\.\.?\z"
    )


def write_named_files(files: DataFrame, path: str, folders: Sequence[str]) -> None:
    """Create ``folders`` under ``path`` and write each row as a UTF-8 file; null text produces an empty file.

    File names must be unique within a folder. The job fails without partial output if a target folder
    already exists, or if a row has a folder outside ``folders`` or a name that fails ``is_valid_file_name``.
    """
    folder, name = col("folder"), col("file_name")
    invalid_path_error = raise_error(
        format_string("No file can be written as %s/%s.", folder, name)
    )
    validated_name = when(
        folder.isin(*folders) & is_valid_file_name(name), name
    ).otherwise(invalid_path_error)
    output_df = files.select(
        folder, validated_name, coalesce("file_text", lit(""))
    ).toDF(*_COLUMNS)
    output_df.write.save(
        format=NamedFilesDataSource.name(),
        mode="append",
        **_register_source_and_get_options(files.sparkSession, path, folders),
    )


def read_named_files(
    spark: SparkSession, path: str, folders: Sequence[str]
) -> DataFrame:
    """Read one row per file from ``folders`` under ``path``, non-recursively and including hidden files."""
    return spark.read.load(
        format=NamedFilesDataSource.name(),
        **_register_source_and_get_options(spark, path, folders),
    )


class NamedFilesDataSource(DataSource):
    """Data source configured by the options ``path`` (a URI) and ``folders`` (slash-separated folder names)."""

    @classmethod
    def name(cls) -> str:
        return "litdex_named_files"

    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in _COLUMNS)

    def writer(self, schema: object, overwrite: bool) -> "NamedFilesWriter":
        return NamedFilesWriter(
            self.options["path"], self.options["folders"].split("/")
        )

    def reader(self, schema: object) -> "NamedFilesReader":
        return NamedFilesReader(
            self.options["path"], self.options["folders"].split("/")
        )


class NamedFilesWriter(DataSourceArrowWriter):
    """Writer for a single job. Cleanup only ever deletes its own staging folder."""

    def __init__(self, uri: str, folders: Sequence[str]):
        self._system, self._root = FileSystem.from_uri(uri)
        self._folders, self._staging = folders, f"{self._root}/_staging-{uuid4().hex}"
        for file_info in self._system.get_file_info(
            [f"{self._root}/{folder}" for folder in folders]
        ):
            if file_info.type != FileType.NotFound:
                raise FileExistsError(file_info.path)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        attempt_path = f"{self._staging}/attempt-{uuid4().hex}"
        relative_paths = []
        self._create_staging(attempt_path)
        try:
            for batch in iterator:
                for folder, name, text in zip(
                    *(column.to_pylist() for column in batch.columns), strict=True
                ):
                    with self._system.open_output_stream(
                        f"{attempt_path}/{len(relative_paths)}", compression=None
                    ) as file:
                        file.write(text.encode())
                    relative_paths.append(f"{folder}/{name}")
            for index, name in enumerate(relative_paths):
                self._system.move(
                    f"{attempt_path}/{index}", f"{self._staging}/files/{name}"
                )
        finally:
            self._system.delete_dir(attempt_path)
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        self._create_staging()
        for folder in self._folders:
            self._system.move(
                f"{self._staging}/files/{folder}", f"{self._root}/{folder}"
            )
        self._system.delete_dir(self._staging)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        if self._system.get_file_info(self._staging).type != FileType.NotFound:
            self._system.delete_dir(self._staging)

    def _create_staging(self, *extra_paths: str) -> None:
        for path in (
            *extra_paths,
            *(f"{self._staging}/files/{folder}" for folder in self._folders),
        ):
            self._system.create_dir(path)


@dataclass
class _FilePartition(InputPartition):
    folder: str
    names: list[str]


class NamedFilesReader(DataSourceReader):
    """Reader that lists files at planning time, like Spark's built-in sources, and reads them in tasks."""

    def __init__(self, uri: str, folders: Sequence[str]):
        self._system, self._root = FileSystem.from_uri(uri)
        self._folders = folders

    def partitions(self) -> list[_FilePartition]:
        partitions = []
        for folder in self._folders:
            file_infos = self._system.get_file_info(
                FileSelector(f"{self._root}/{folder}")
            )
            names = [
                file_info.base_name for file_info in file_infos if file_info.is_file
            ]
            starts = range(0, max(len(names), 1), _FILES_PER_TASK)
            partitions += [
                _FilePartition(folder, names[start : start + _FILES_PER_TASK])
                for start in starts
            ]
        return partitions

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(partition.names), _FILES_PER_BATCH):
            names = partition.names[start : start + _FILES_PER_BATCH]
            texts = [
                self._read_text(f"{self._root}/{partition.folder}/{name}")
                for name in names
            ]
            yield pa.record_batch(
                [[partition.folder] * len(names), names, texts], names=_COLUMNS
            )

    def _read_text(self, path: str) -> str:
        with self._system.open_input_file(path) as file:
            return file.read().decode(errors="replace")


def _register_source_and_get_options(
    spark: SparkSession, path: str, folders: Sequence[str]
) -> dict[str, str]:
    """Register the data source with the session and return its options."""
    ship_package(spark)
    spark.dataSource.register(NamedFilesDataSource)
    # Spark resolves Python data sources through the calling thread's active session, which new threads lack.
    getattr(
        spark.sparkContext._jvm, "org.apache.spark.sql.classic.SparkSession"
    ).setActiveSession(spark._jsparkSession)
    return {
        "path": quote(FileSystemPath(spark, path).qualified(), safe="/:@="),
        "folders": "/".join(folders),
    }
