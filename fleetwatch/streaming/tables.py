"""Versioned tables that streaming jobs keep up to date: running results and status tables.

Spark's file sink only appends.  A table that each micro-batch merges into (the
running counts and the per-drone status table) is kept as numbered versions: batch ``n`` writes ``<root>/version=<n>``,
replacing a retried attempt of the same batch.  A version counts once Spark
has written its ``_SUCCESS`` marker, so readers never see a partial table.

Each job deletes the versions it wrote itself during the same run once two
newer ones exist; versions left by earlier runs are kept.  The folder
therefore stays small however long the job runs, and a reader that is
still reading the previous version has one batch interval to finish.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.session import arrow_filesystem

KEEP_VERSIONS = 2


def _version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def _is_complete(root: str, version: int) -> bool:
    from pyarrow import fs as pafs
    filesystem, base = arrow_filesystem(root)
    return filesystem.get_file_info(f"{base}/version={version}/_SUCCESS").type == pafs.FileType.File


def complete_versions(root: str) -> list[int]:
    """Numbers of the versions of a versioned table whose write finished."""
    from pyarrow import fs as pafs
    filesystem, base = arrow_filesystem(root)
    versions = []
    for entry in filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
        name = posixpath.basename(entry.path)
        if entry.type == pafs.FileType.Directory and name.startswith("version="):
            number = int(name.split("=", 1)[1])
            if _is_complete(root, number):
                versions.append(number)
    return sorted(versions)


def read_version(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version (below ``before`` if given), or None when there is none.

    With ``before`` the version just below it is tried first, which is the
    common case for consecutive micro-batches; only otherwise is the folder
    listed.
    """
    if before is not None and before > 0 and _is_complete(root, before - 1):
        return spark.read.schema(schema).parquet(_version_path(root, before - 1))
    versions = [v for v in complete_versions(root) if before is None or v < before]
    if not versions:
        return None
    return spark.read.schema(schema).parquet(_version_path(root, versions[-1]))


class VersionWriter:
    """Writes one version per micro-batch and prunes the versions it wrote earlier in this run."""

    def __init__(self, root: str, keep: int = KEEP_VERSIONS):
        self.root = root
        self.keep = keep
        self.written: list[int] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(_version_path(self.root, batch_id))
        if batch_id not in self.written:
            self.written.append(batch_id)
        self._prune()

    def _prune(self) -> None:
        filesystem, base = arrow_filesystem(self.root)
        while len(self.written) > self.keep:
            old = self.written.pop(0)
            filesystem.delete_dir(f"{base}/version={old}")


def upsert_versioned(root: str, schema: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]):
    """A ``foreachBatch`` function that merges each batch into the versioned table at ``root``."""
    writer = VersionWriter(root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        previous = read_version(batch.sparkSession, root, schema, before=batch_id)
        writer.write(merge(previous, batch), batch_id)
    return apply
