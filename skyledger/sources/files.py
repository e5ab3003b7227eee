"""Storage-agnostic Hadoop FileSystem helpers for operations the DataFrame API does not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.mkdirs(path):
        raise OSError(f"Could not make {location}.")


def move(spark: SparkSession, source: str, destination: str) -> None:
    fs, path = _get_filesystem_and_path(spark, source)
    if not fs.rename(path, _get_filesystem_and_path(spark, destination)[1]):
        raise OSError(f"Could not move {source} to {destination}.")


def list_folder(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_new_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small file atomically by renaming a temporary file. The destination must not already exist."""
    folder, _, name = location.rpartition("/")
    temp_location = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, temp_location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())
    if exists(spark, location):
        raise FileExistsError(location)
    move(spark, temp_location, location)


def remove(spark: SparkSession, location: str) -> None:
    """Delete a file or folder recursively. Use only on paths created by the current run."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.delete(path, True)
