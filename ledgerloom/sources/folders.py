"""File system utilities for any Hadoop-compatible storage that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Parquet readers ignore folders whose names start with an underscore.
DRAFTS_FOLDER = "_drafts"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if it does not exist, and return whether this call created it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. An existing file is never overwritten."""
    folder, _, name = path.rpartition("/")
    (fs, hadoop_path), (_, temp_path) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    # Check first: unlike other file systems, the local one overwrites an existing file on rename.
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise (FileExistsError if fs.exists(hadoop_path) else OSError)(
            f"Cannot create {path}"
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(hadoop_path) or ()
    }


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size in bytes and its modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def list_subfolders_with_marker(
    spark: SparkSession, path: str, marker: str
) -> list[str]:
    """Return the sorted names of the direct subfolders of ``path`` that contain a file named ``marker``."""
    return [
        marker_path.split("/")[-2]
        for marker_path in matching(spark, f"{path}/*/{marker}")
    ]


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Raises if the path already exists."""
    fs, hadoop_path = _create_folder(spark, path)
    fs.deleteOnExit(hadoop_path)


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder this application created with ``create_temp_folder``. Other paths are ignored."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


@contextmanager
def drafts(spark: SparkSession, roots: Sequence[str]) -> Iterator[str]:
    """Create a hidden draft folder under each of ``roots`` and yield their shared relative path.

    The folders are deleted on success and kept on failure, since a later run may need their contents.
    """
    relative_path = f"{DRAFTS_FOLDER}/{uuid.uuid4().hex}"
    created_folders = [
        _create_folder(spark, f"{root}/{relative_path}") for root in roots
    ]
    yield relative_path
    for fs, hadoop_path in created_folders:
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder of files. Idempotent, safe to run concurrently, and resumable where renames are not atomic."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    moves = [(source_path, target_path)]
    if fs.exists(target_path):
        remaining_names = [
            path.rpartition("/")[2] for path in matching(spark, f"{source}/*")
        ]
        moves = [
            (source_path.suffix(f"/{name}"), target_path.suffix(f"/{name}"))
            for name in remaining_names
        ]
    for src, dst in moves:
        with suppress(Py4JJavaError):
            fs.rename(src, dst)
        if fs.exists(src) or not fs.exists(dst):
            raise OSError(f"Cannot move {src} to {dst}")


def _create_folder(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create a new folder at {path}")
    return fs, hadoop_path


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
