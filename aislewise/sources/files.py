"""File utilities for any Hadoop-compatible file system: HDFS, an object store or local disk."""

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the session's configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` unless `path` exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return `path` as a local file system path, or `None` if it is remote."""
    scheme, local_path = qualify_path(spark, path).split(":", 1)
    return local_path if scheme == "file" else None


def require_no_path_overlap(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise `ValueError` if writing to `output` would overwrite or modify one of the inputs."""
    target = qualify_path(spark, output) + "/"
    for path in inputs:
        source = qualify_path(spark, path) + "/"
        if source.startswith(target) or target.startswith(source):
            raise ValueError(f"The output {output} overlaps the input {path}")


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in a directory in arbitrary order, or nothing if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        listing = file_system.listStatusIterator(hadoop_path)
        while listing.hasNext():
            yield listing.next().getPath().getName()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def read_leading_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read the first `size` bytes of one data file at or under `path`, for format detection."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    root = qualify_path(spark, path)
    listing = file_system.listFiles(hadoop_path, True)
    while listing.hasNext():
        file = listing.next().getPath()
        segments = file.toString().removeprefix(root).split("/")
        if not any(segment.startswith(("_", ".")) for segment in segments):
            stream = file_system.open(file)
            try:
                return bytes(stream.readNBytes(size))
            finally:
                stream.close()
    return b""


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, or return `None` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, record: dict) -> None:
    """Overwrite a small JSON file by renaming a temporary file, to avoid partial writes."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, hadoop_path = resolve_hadoop_path(spark, qualify_path(spark, path))
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write((json.dumps(record, indent=2) + "\n").encode())
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(temp_path, hadoop_path, options)


def get_or_create_json(spark: SparkSession, path: str, record: dict) -> dict:
    """Return the JSON record stored at `path`, or write and return `record` if there is none."""
    existing = read_json(spark, path)
    if existing is not None:
        return existing
    write_json(spark, path, record)
    return record


def fingerprint(spark: SparkSession, *paths: str) -> str | None:
    """Return a digest of the paths, sizes and modification times of all files under `paths`.

    Returns `None` if any path is missing. Only file metadata is read, never the contents.
    """
    if not all(exists(spark, path) for path in paths):
        return None
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    n_files, checksum = listing.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{checksum}"
