"""Makes this package importable on executors that run its Python UDFs."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zips the package once per application and adds it with ``addPyFile``."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    name = os.path.basename(root)
    fd, archive = tempfile.mkstemp(prefix=f"{name}-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            if "__pycache__" in folder:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _shipped.add(app)
