"""Makes the library importable in the executors' Python workers."""

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from wakeline.sources.files import FileSystemClient, join
from wakeline.sources.workspace import get_application_folder

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    # If the package is not a directory, it was submitted as an archive and is already distributed.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        fs = FileSystemClient(spark)
        zip_path = join(get_application_folder(spark), f"{uuid.uuid4().hex}.zip")
        fs.write_bytes(zip_path, zip_buffer.getvalue())
        sc.addPyFile(fs.qualified(zip_path))
    _shipped_app_ids.add(sc.applicationId)
