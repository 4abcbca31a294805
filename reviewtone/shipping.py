"""Distribute the library to executors so that Python tasks can import it."""

import io
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

from reviewtone.storage import output_folder, write_file_atomic


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Zip this library to shared storage and add it to the executors' Python path."""
    package_dir = Path(__file__).resolve().parent
    if not package_dir.is_dir():
        return  # Imported from an archive that ``--py-files`` has already distributed.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{output_folder(spark, package_dir.name)}.zip"
    write_file_atomic(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
