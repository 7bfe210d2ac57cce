"""Distribute this package to the executors, so that Python tasks run on clusters where it is not installed."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from litdex.sources.files import FileSystemPath
from litdex.sources.scratch import get_application_folder

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and add it to the executors' Python path, once per application.

    This is a no-op if the package was loaded from an archive, as with ``spark-submit --py-files``.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        zip_path = (
            f"{get_application_folder(spark).path}/{package_dir.name}-sources.zip"
        )
        FileSystemPath(spark, zip_path).write_bytes(buffer.getvalue())
        sc.addPyFile(FileSystemPath(spark, zip_path).qualified())
        _shipped_app_ids.add(sc.applicationId)
