"""Distribute the library to the executors so that Python tasks can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from edgetally.workspace import new_folder_path

_ARCHIVE_NAME = "edgetally-tasks.zip"


def ship_library(spark: SparkSession) -> None:
    """Distribute the package like ``--py-files``, once per application, unless already zipped."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            name = source.relative_to(package_dir.parent).as_posix()
            archive.writestr(name, source.read_bytes())

    archive_path = f"{new_folder_path(spark, 'library')}/{_ARCHIVE_NAME}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(archive_path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
        hadoop_path, False
    )
    stream.write(buffer.getvalue())
    stream.close()
    sc.addPyFile(archive_path)
