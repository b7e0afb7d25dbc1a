"""Replace a written folder only once its successor is complete.

Spark's own overwrite removes the old files first, so a job that fails midway leaves neither
version.  Here the new version is written beside the old one and then takes its name; the old
one stays in the folder ``_replaced`` next to it, until somebody clears that.  Names that begin
with an underscore are not read as data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

REPLACED = "_replaced"


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then put it in the place of ``path``; returns ``path``.

    Works on any Hadoop file system.  If ``write`` fails, ``path`` stays as it was; if the new
    folder cannot take its place, the old one returns to it.
    """
    path = path.rstrip("/")
    parent, name = path.rsplit("/", 1) if "/" in path else (".", path)
    run = uuid.uuid4().hex
    staged, replaced = f"{parent}/_staged_{name}_{run}", f"{parent}/{REPLACED}/{name}_{run}"
    jvm = spark.sparkContext._jvm
    new, old, final = (jvm.org.apache.hadoop.fs.Path(p) for p in (staged, replaced, path))
    files = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        write(staged)
    except BaseException:
        files.delete(new, True)
        raise
    had_one = files.exists(final)
    if had_one:
        files.mkdirs(old.getParent())
        if not files.rename(final, old):
            raise OSError(f"cannot move {path} aside; the new version is in {staged}")
    if not files.rename(new, final):
        if had_one:
            files.rename(old, final)
        raise OSError(f"cannot move {staged} to {path}")
    return path
