"""Numbered version folders that provide atomic overwrites and appends on plain files.

Every write goes to a new folder and is committed once Spark writes its ``_SUCCESS`` marker::

    paths/v000001/                 full snapshot, superseded
    paths/v000002/                 full snapshot, current
    paths/v000003-delta-batch7/    delta on that snapshot, from micro-batch 7
    paths/v000004-delta/           no marker: incomplete write, ignored
    paths/v000005-delta-after2/    compacted delta, supersedes all deltas after version 2

Versions are never modified or deleted, so readers never see partial output and a failed run
leaves the previous state readable. Concurrent writes to the same output are not supported.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from metatrail.sources import filesystem

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_NAME_PATTERN = re.compile(
    r"v(?P<number>\d+)(?P<delta>-delta)?(?:-after(?P<after>\d+))?(?:-batch(?P<batch>\d+))?"
)


@dataclass(frozen=True)
class Version:
    folder: str
    number: int
    is_delta: bool = False
    batch_id: int | None = None
    replaces_after: int | None = None

    @property
    def path(self) -> str:
        delta_suffix = "-delta" if self.is_delta else ""
        after_suffix = (
            "" if self.replaces_after is None else f"-after{self.replaces_after}"
        )
        batch_suffix = "" if self.batch_id is None else f"-batch{self.batch_id}"
        return filesystem.join_path(
            self.folder, f"v{self.number:06d}{delta_suffix}{after_suffix}{batch_suffix}"
        )


def list_current_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return the latest committed snapshot, if any, and the active committed deltas after it."""
    current = []
    for version in reversed(_list_all_versions(spark, folder)):
        if current and version.number > (
            current[-1].replaces_after or current[-1].number
        ):
            continue
        if filesystem.is_file(
            spark, filesystem.join_path(version.path, _SUCCESS_MARKER)
        ):
            current.append(version)
            if not version.is_delta:
                break
    return current[::-1]


def next_version(
    spark: SparkSession,
    folder: str,
    *,
    is_delta: bool = False,
    batch_id: int | None = None,
    replaces_after: int | None = None,
) -> Version:
    """Return the next version to write. Version numbers of incomplete writes are not reused."""
    existing = _list_all_versions(spark, folder)
    return Version(
        folder,
        existing[-1].number + 1 if existing else 1,
        is_delta,
        batch_id,
        replaces_after,
    )


def version_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker even if the cluster disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Commit a version made up of several writes by creating its ``_SUCCESS`` marker."""
    filesystem.write_json(spark, filesystem.join_path(path, _SUCCESS_MARKER), {})


def _list_all_versions(spark: SparkSession, folder: str) -> list[Version]:
    matches = filter(
        None, map(_VERSION_NAME_PATTERN.fullmatch, filesystem.list_names(spark, folder))
    )
    versions = [
        Version(
            folder,
            int(match["number"]),
            is_delta=match["delta"] is not None,
            batch_id=None if match["batch"] is None else int(match["batch"]),
            replaces_after=None if match["after"] is None else int(match["after"]),
        )
        for match in matches
    ]
    return sorted(versions, key=lambda version: version.number)
