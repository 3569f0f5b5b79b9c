"""File system helpers that use the Hadoop API to support any URI Spark can read. None of them deletes data."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, regexp_replace

# File listings and scans format the URI scheme prefix differently.
_URI_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:/+"


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, as Spark readers and writers resolve it."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern. A literal path matches itself if it exists."""
    file_system, hadoop_path = _open(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to a path that doesn't exist yet."""
    (file_system, source_path), (_, target_path) = _open(spark, source), _open(
        spark, target
    )
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} could not be moved to {target}")


def file_key(uri: str) -> str:
    """Strip the scheme from a ``DataFrame.inputFiles`` URI so that it matches ``input_file_path``."""
    return re.sub(_URI_SCHEME_PATTERN, "", uri)


def input_file_path() -> Column:
    """Return each row's source file URI without its scheme. Only valid on rows read directly from files."""
    return regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "")


def is_in_files(file_keys: Iterable[str]) -> Column:
    """Test whether ``input_file_path`` is in ``file_keys``. Spark prunes its file listing and opens no other files."""
    # Build the predicate as SQL, because a long list of Python literals would be sent to the JVM one at a time.
    in_list = ", ".join("'" + key.replace("'", r"\'") + "'" for key in ("", *file_keys))
    return expr(
        f"regexp_replace(_metadata.file_path, '{_URI_SCHEME_PATTERN}', '') IN ({in_list})"
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it doesn't already exist."""
    file_system, hadoop_path = _open(spark, path)
    file_system.createNewFile(hadoop_path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted child paths of a folder. A file returns its own path, and a missing path an empty list."""
    file_system, hadoop_path = _open(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return sorted(status.getPath().toString() for status in statuses)


def get_folder_sizes(
    spark: SparkSession, root: str, folders: Iterable[str]
) -> list[int]:
    """Return the size in bytes of each given folder under ``root``, without opening any files."""
    file_system = _open(spark, root)[0]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    return [
        file_system.getContentSummary(path_class(folder)).getLength()
        for folder in folders
    ]


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _open(spark, path)
    return file_system.exists(hadoop_path)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is missing, empty or the output of an earlier write, to avoid replacing unrelated files."""
    file_system, hadoop_path = _open(spark, path)
    if not file_system.exists(hadoop_path) or glob_paths(
        spark, f"{path}/{{_SUCCESS,_temporary}}"
    ):
        return
    if len(file_system.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{path} holds files that no job wrote, so it is not replaced"
        )


def require_non_overlapping_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if one path is nested in another, since replacing the outer folder would destroy both."""
    qualified_paths = sorted(f"{qualify_path(spark, path)}/" for path in paths)
    for outer, inner in zip(qualified_paths, qualified_paths[1:]):
        if inner.startswith(outer):
            raise ValueError(
                f"{inner} lies within {outer}; inputs and outputs need separate folders"
            )
