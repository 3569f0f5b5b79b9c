"""Writers for Parquet folders. Each one returns the written data, read back lazily."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from txlake.operators.skew import is_small
from txlake.sources.files import (
    list_children,
    exists,
    qualify_path,
    move,
    require_replaceable,
    touch,
)

# Sibling of each replaced folder that holds its staged and superseded versions. Readers ignore names starting with "_".
VERSIONS_FOLDER = "_versions"
VERSION_FOLDER_PATTERN = re.compile(r"/version-(\d{8})-[0-9a-f]{8}\Z")
_ACCEPTED = "_ACCEPTED"
_SUPERSEDED_SUFFIX = "-superseded"


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker, even on a cluster that disables it."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


@dataclass(frozen=True)
class Version:
    """An immutable snapshot of a published table, stored in its own folder that is never moved.

    Publishing therefore copies no data on an object store, and queries running on the previous version can finish.
    """

    rows: DataFrame
    folder: str

    @classmethod
    def write(cls, rows: DataFrame, path: str) -> Version:
        """Write the next version under ``path``, which must contain only versions. It becomes current once accepted."""
        version_matches = [
            VERSION_FOLDER_PATTERN.search(child)
            for child in list_children(rows.sparkSession, path)
        ]
        if not all(version_matches):
            raise FileExistsError(
                f"{path} holds files that are no versions of a published result"
            )
        next_version = max((int(match[1]) for match in version_matches), default=0) + 1
        folder = f"{path.rstrip('/')}/version-{next_version:08d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(folder)
        return cls(_read_back(rows, folder), folder)

    @classmethod
    def current(cls, spark: SparkSession, path: str) -> Version | None:
        """Return the latest accepted version under ``path``, for readers that don't use the catalog."""
        accepted_folders = (
            folder
            for folder in reversed(list_children(spark, path))
            if exists(spark, f"{folder}/{_ACCEPTED}")
        )
        return next(
            (cls(spark.read.parquet(folder), folder) for folder in accepted_folders),
            None,
        )

    def accept(self) -> None:
        touch(self.rows.sparkSession, f"{self.folder}/{_ACCEPTED}")


def _staging_prefix(spark: SparkSession, path: str) -> str:
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return f"{parent}/{VERSIONS_FOLDER}/{name.replace('=', '-')}-"


def resolve_current_folder(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the staging folder that holds its data if a swap is between its two renames.

    Only then does a staging folder exist alongside the version it superseded, so it is complete and validated.
    """
    if exists(spark, path):
        return path
    versions_folder, _, prefix = _staging_prefix(spark, path).rpartition("/")
    child_names = {
        child.rpartition("/")[2] for child in list_children(spark, versions_folder)
    }
    staging_names = (
        name
        for name in sorted(child_names)
        if re.fullmatch(f"{re.escape(prefix)}[0-9a-f]{{32}}", name)
    )
    return next(
        (
            f"{versions_folder}/{name}"
            for name in staging_names
            if name + _SUPERSEDED_SUFFIX in child_names
        ),
        path,
    )


def new_staging_folder(spark: SparkSession, path: str) -> str:
    """Return an unused staging folder for ``path``, after completing any swap interrupted by a killed process.

    Raises ``FileExistsError`` if ``path`` contains anything other than the output of an earlier write.
    """
    if (current_folder := resolve_current_folder(spark, path)) != path:
        move(spark, current_folder, path)
    require_replaceable(spark, path)
    return _staging_prefix(spark, path) + uuid.uuid4().hex


def promote_staging_folder(spark: SparkSession, folder: str, path: str) -> None:
    """Swap the staging ``folder`` into ``path`` with two renames. The old version is kept, and restored on failure."""
    superseded_folder = folder + _SUPERSEDED_SUFFIX
    if exists(spark, path):
        move(spark, path, superseded_folder)
    try:
        move(spark, folder, path)
    finally:
        if not exists(spark, path) and exists(spark, superseded_folder):
            move(spark, superseded_folder, path)
    spark.catalog.refreshByPath(path)


@dataclass(frozen=True)
class StagedWrite:
    """Staged data for a folder that is read from a fixed ``path``. The ``rows`` can be validated before the commit."""

    rows: DataFrame
    folder: str
    path: str

    @classmethod
    def write(
        cls, rows: DataFrame, path: str, partitioned_by: str | None = None
    ) -> StagedWrite:
        folder = new_staging_folder(rows.sparkSession, path)
        writer_with_success_marker(rows).parquet(folder, partitionBy=partitioned_by)
        return cls(_read_back(rows, folder), folder, path)

    def commit(self) -> DataFrame:
        promote_staging_folder(self.rows.sparkSession, self.folder, self.path)
        return _read_back(self.rows, self.path)


def replace_folder(
    rows: DataFrame, path: str, partitioned_by: str | None = None
) -> DataFrame:
    """Replace the data at ``path`` with ``rows``. The previous data stays readable until the write completes."""
    return StagedWrite.write(rows, path, partitioned_by).commit()


def rebalance_for_write(rows: DataFrame, by: str) -> DataFrame:
    """Repartition ``rows`` for a write partitioned by the column ``by``.

    Rebalancing produces few files per partition value and splits skewed values across several tasks. Small outputs
    spend most of their time opening files, so they are spread over all cores instead.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, by)
        if is_small(rows)
        else rows.hint("rebalance", by)
    )


def write_partitioned(rows: DataFrame, path: str, by: str) -> DataFrame:
    """Write one ``<by>=<value>`` partition per value, overwriting only the partitions present in ``rows``."""
    writer = rebalance_for_write(rows, by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").partitionBy(by).parquet(path)
    return _read_back(rows, path)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)
