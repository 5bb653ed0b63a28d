"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import hashlib
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, path = _get_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(path) or ())


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a marker or a manifest."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file written by `write_small_file`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a short hash of the files' paths, sizes and modification times.

    A restarted job uses it to check that stored results match its inputs. No file is opened.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    checksum = bit_xor(xxhash64("path", "length", "modificationTime"))
    summary = listing.coalesce(1).agg(count("*"), checksum)
    return hashlib.sha256(repr((list(paths), *summary.first())).encode()).hexdigest()[
        :16
    ]


class ManagedFolder:
    """A directory that this object creates and can therefore safely delete.

    Unless `lasting` is set, it is also deleted when the application exits.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, lasting: bool = False
    ) -> None:
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)
        if not lasting:
            self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
