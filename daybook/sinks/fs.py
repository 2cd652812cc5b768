"""File listing and existence checks through Spark's own file sources.

Paths may be local folders or object-store URIs; Spark's file index lists
them.  Only names, times and sizes are read, never contents: the
``binaryFile`` source skips file contents when they are not selected.
"""

from __future__ import annotations

import os

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def file_versions(spark: SparkSession, folder: str, glob: str = "*") -> dict[str, str]:
    """Files directly under ``folder`` matching ``glob``: name to a text that changes when the file is replaced."""
    try:
        listed = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "false")
            .load(folder)
            .select("path", F.concat_ws("/", F.unix_micros("modificationTime"), "length").alias("version"))
            .collect()
        )
    except AnalysisException:
        return {}
    here = folder.rstrip("/").split(":", 1)[-1].rstrip("/")
    found = {}
    for row in listed:
        parent, _, name = row.path.rpartition("/")
        if parent.rstrip("/").endswith(here):
            found[name] = row.version
    return dict(sorted(found.items()))


def shared_folder(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a folder or file, for code that runs inside a task.

    Local and mounted paths and the object stores that Arrow opens will do
    (``s3a://`` is read as ``s3://``).
    """
    if uri.startswith("s3a://"):
        uri = "s3://" + uri[len("s3a://") :]
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:") :].lstrip("/")
    if "://" in uri:
        return FileSystem.from_uri(uri)
    return LocalFileSystem(), os.path.abspath(uri)


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
