"""Publishing a folder's content in versions, so that readers always find one whole version.

Every version has a folder of its own below ``path``. Once it is complete, an empty file is created that names it. Creating a file
either happens or doesn't, so a stop at any point leaves the version published before. Earlier versions stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

POINTERS = "_published"


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def new_version(path: str) -> str:
    """The folder for a version that is about to be written."""
    return f"{path.rstrip('/')}/v-{uuid.uuid4().hex}"


def published_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of all versions published below ``path``, the latest last."""
    folder, fs = _folder(spark, f"{path.rstrip('/')}/{POINTERS}")
    if not fs.exists(folder):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(folder))
    return [f"{path.rstrip('/')}/{name.split('.', 1)[1]}" for name in names]


def published(spark: SparkSession, path: str) -> str | None:
    """The folder of the version that readers should use, or None before the first one."""
    return next(reversed(published_versions(spark, path)), None)


def publish(spark: SparkSession, version: str) -> None:
    """Makes a completely written version the one that readers find. Of two writers at once, the one that comes last wins."""
    path, name = version.rsplit("/", 1)
    number = len(published_versions(spark, path))
    folder, fs = _folder(spark, f"{path}/{POINTERS}")
    fs.mkdirs(folder)
    while not fs.createNewFile(_folder(spark, f"{path}/{POINTERS}/{number:012d}.{name}")[0]):
        number += 1
