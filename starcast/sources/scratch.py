"""Intermediate tables in the cluster's shared checkpoint directory.

Materialising a table truncates its lineage, protects it from executor loss and gives the optimiser
its actual size, which drives every broadcast decision. Scratch tables are deleted when the
application exits, or earlier by `temporary_scratch` and `ScratchGenerations`.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starcast.session import map_concurrently
from starcast.sources.files import ManagedFolder, qualify_path

# Per-task write buffer budget, divided among the open files when writing buckets concurrently.
_BUFFERED_BYTES = 128 << 20
_PAGE_BYTES = 64 << 10

# The directories created so far in each enclosing cleanup scope.
_active_scopes: ContextVar[tuple[list[ManagedFolder], ...]] = ContextVar(
    "open_blocks", default=()
)


def shared_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starcast-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a unique output path under the shared root."""
    return output or f"{shared_root(spark)}/starcast-output/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute the DataFrame once, write it to a scratch table and read it back."""
    path = _new_folder(rows.sparkSession)
    rows.write.mode("append").parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_in_buckets(
    rows: DataFrame, bucket_col: str, num_buckets: int
) -> DataFrame:
    """Materialise the DataFrame as a bucketed table, so Spark knows how the scan is partitioned.

    Spark only reads bucketing metadata from the catalog. The returned DataFrame retains it, so the
    catalog entry is dropped immediately, leaving the files in place.

    If the session allows a concurrent file writer for every bucket, tasks write directly to the
    bucket files. This avoids a shuffle and a sort, so rows are written to disk only once.
    """
    spark = rows.sparkSession
    table_name = f"spark_catalog.default.starcast_{uuid.uuid4().hex}"
    path = qualify_path(spark, _new_folder(spark))
    if num_buckets < int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")):
        writer = (
            rows.write.option("parquet.block.size", _BUFFERED_BYTES // num_buckets)
            .option("parquet.page.size", _PAGE_BYTES)
            .option("parquet.dictionary.page.size", _PAGE_BYTES)
        )
    else:
        writer = rows.repartition(num_buckets, bucket_col).write
    writer.bucketBy(num_buckets, bucket_col).saveAsTable(
        table_name, "parquet", path=path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialise one or more independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, map_concurrently(spark, materialize, tables.values())))


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch tables created in a `with` block or decorated function when it exits.

    Results needed afterwards must be published or collected, not backed by those tables.
    """
    folders: list[ManagedFolder] = []
    with _track_folders(folders, then_remove=folders):
        yield


class ScratchGenerations:
    """Retains only the latest scratch tables of a job whose iterations supersede one another."""

    def __init__(self) -> None:
        self._newest: list[ManagedFolder] = []

    def next(self) -> AbstractContextManager:
        """Return a scope for a new generation. The previous generation is deleted on exit."""
        previous, self._newest = self._newest, []
        return _track_folders(self._newest, then_remove=previous)

    def same(self) -> AbstractContextManager:
        """Return a scope that adds its tables to the current generation."""
        return _track_folders(self._newest, then_remove=[])

    def close(self) -> None:
        """Delete the current generation's tables."""
        while self._newest:
            self._newest.pop().remove()


@contextmanager
def _track_folders(
    made: list[ManagedFolder], then_remove: list[ManagedFolder]
) -> Iterator[None]:
    token = _active_scopes.set((*_active_scopes.get(), made))
    try:
        yield
    finally:
        _active_scopes.reset(token)
        for folder in then_remove:
            folder.remove()


def _new_folder(spark: SparkSession) -> str:
    folder = ManagedFolder(
        spark, f"{shared_root(spark)}/starcast-scratch/{uuid.uuid4().hex}"
    )
    for scope in _active_scopes.get():
        scope.append(folder)
    return folder.path
