"""File and directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}"


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def total_bytes(spark: SparkSession, folder: str) -> int:
    filesystem, hadoop_path = resolve_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_json(spark: SparkSession, path: str) -> dict:
    filesystem, hadoop_path = resolve_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, content: Mapping) -> None:
    """Atomically write a small JSON file, failing if it already exists."""
    filesystem, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(bytearray(json.dumps(content, indent=2).encode()))
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
