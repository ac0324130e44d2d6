"""Distribute files and the tablewright package to executors."""

import hashlib
import io
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

from tablewright.sources.filesystem import Location
from tablewright.sources.scratch import get_scratch_dir

_DISTRIBUTED_FILES: set[str] = set()
_SHARING, _PACKING = Lock(), Lock()


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to current and future executors. Return its name for ``SparkFiles.get``."""
    sc = spark.sparkContext
    file_name = f"{sc.applicationId}-{hashlib.sha256(content).hexdigest()[:24]}{suffix}"
    with _SHARING:
        if file_name not in _DISTRIBUTED_FILES:
            location = Location(
                spark, f"{get_scratch_dir(spark)}/tablewright/{file_name}"
            )
            location.write(content)
            location.remove_on_exit()
            add_file = sc.addPyFile if suffix == ".zip" else sc.addFile
            add_file(location.uri)
            _DISTRIBUTED_FILES.add(file_name)
    return file_name


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on executors."""
    with _PACKING:
        distribute_file(spark, _build_package_archive(), ".zip")


@cache
def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_source_files(
            resources.files("tablewright"), "tablewright"
        ):
            archive.writestr(path, source)
    return buffer.getvalue()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
