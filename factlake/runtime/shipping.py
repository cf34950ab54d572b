"""Distribute this package to executors so that Python workers can import it in tasks."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from factlake.runtime.files import Location
from factlake.runtime.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_applications: set[str] = set()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to the executors, once per application.

    Do nothing if the package was loaded from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_applications or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        zip_path = f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
        Location(spark, zip_path).write_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_applications.add(sc.applicationId)
