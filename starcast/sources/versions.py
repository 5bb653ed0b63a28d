"""Atomic, versioned publishing: reruns supersede results and readers never see partial writes.

Every write goes to a new numbered subfolder (`v000001`, `v000002`, ...) and is committed by a
`_PUBLISHED` marker file. Readers use the latest committed version. Nothing is overwritten or
deleted, so a failed run cannot corrupt the last successful result.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.files import matching_paths, write_small_file
from starcast.sources.tables import quoted

# Spark's _SUCCESS marker is written too early: before validation and a version's other outputs.
_MARKER = "_PUBLISHED"


class Version(NamedTuple):
    """A version subfolder. The optional tag identifies the input it was built from."""

    number: int
    tag: str
    path: str


def list_complete_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the committed versions, oldest first."""
    markers = matching_paths(spark, f"{folder}/v[0-9]*/{_MARKER}")
    return sorted(version_at(marker.removesuffix(f"/{_MARKER}")) for marker in markers)


def current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version."""
    versions = list_complete_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"Nothing complete has been published in {folder}")
    return versions[-1].path


def path_if_current(spark: SparkSession, folder: str, tag: str) -> str | None:
    """Return the path of the latest committed version if its tag matches, otherwise None."""
    versions = list_complete_versions(spark, folder)
    return versions[-1].path if versions and versions[-1].tag == tag else None


@contextmanager
def new_version(
    spark: SparkSession, folder: str, tag: str = "", after: Version | None = None
) -> Iterator[str]:
    """Yield the path of a new version and commit it if the block exits without error.

    A writer can pass the version it just published as `after` to avoid listing the folder.
    """
    existing = (
        [after]
        if after
        else map(version_at, matching_paths(spark, f"{folder}/v[0-9]*"))
    )
    number = max((version.number for version in existing), default=0) + 1
    path = f"{folder}/v{number:06d}" + (f"-{tag}" if tag else "")
    yield path
    write_small_file(spark, f"{path}/{_MARKER}", "")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet to a path that must not exist yet, and return a scan of it."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*map(quoted, df.columns))


def publish(
    df: DataFrame, folder: str, *, partition_by: Sequence[str] = (), tag: str = ""
) -> DataFrame:
    """Publish the DataFrame as the folder's current version and read it back."""
    with new_version(df.sparkSession, folder, tag) as path:
        return write_table(df, path, partition_by)


def publish_once(
    spark: SparkSession, folder: str, tag: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the current version if its tag matches; otherwise build and publish a new one."""
    if path := path_if_current(spark, folder, tag):
        return spark.read.parquet(path)
    return publish(build(), folder, tag=tag)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's current version using its stored schema."""
    return spark.read.parquet(current_path(spark, folder))


def version_at(path: str) -> Version:
    """Parse the version number and tag from a version path."""
    number, _, tag = path.rsplit("/", 1)[1].removeprefix("v").partition("-")
    return Version(int(number), tag, path)
