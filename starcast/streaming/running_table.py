"""Idempotent streaming sinks that apply each micro-batch exactly once, even if it is retried."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.files import ManagedFolder, get_size_bytes
from starcast.sources.versions import (
    Version,
    list_complete_versions,
    new_version,
    publish,
    version_at,
)

_CHANGES, _WHOLE = "changes", "whole"

# A version is compacted with later versions unless it exceeds this multiple of their total size.
_SIZE_RATIO = 2


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table that combines all batches with `merge`, which must accept its output.

    Each batch writes only a delta, so write cost does not grow with the table. Once there are
    `compact_every` live versions, size-tiered compaction merges the latest versions of comparable
    size into one. A large table is therefore rewritten only after its deltas reach about half its
    size, regardless of stream restarts. Versions are tagged with their batch ids, so a batch
    retried after a restart is detected and skipped.

    Superseded versions are retained until the next compaction so that active readers can finish,
    then deleted if this instance wrote them. Versions from earlier runs are never deleted; use
    `expired` to list them.
    """

    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 16
    _live: list[Version] = field(default_factory=list, init=False, repr=False)
    _written: dict[int, ManagedFolder] = field(
        default_factory=dict, init=False, repr=False
    )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one batch, whose rows must already be merged with each other.

        Skips listing the folder if this instance has just committed the preceding batch.
        """
        spark, live = df.sparkSession, self._live.copy()
        self._live.clear()
        previous = (
            live[-1] if live and _get_batch_ids(live[-1]).stop == batch_id else None
        )
        if not previous:
            live, _ = _replay_versions(list_complete_versions(spark, self.folder))
        if live and _get_batch_ids(live[-1]).stop > batch_id:
            return
        to_compact = (
            self._worth_merging(spark, live) if len(live) >= self.compact_every else []
        )
        retained = live[: len(live) - len(to_compact)]
        if to_compact:
            df = self.merge(self._scan(spark, to_compact).unionByName(df))
        range_prefix = f"{_get_batch_ids(to_compact[0]).start}-" if to_compact else ""
        tag = (
            f"{_CHANGES}-{range_prefix}{batch_id}"
            if retained
            else f"{_WHOLE}-{batch_id}"
        )
        with new_version(spark, self.folder, tag, previous) as path:
            latest = version_at(path)
            self._written[latest.number] = ManagedFolder(spark, path, lasting=True)
            df.write.mode("append").parquet(path)
        self._live.extend([*retained, latest])
        if to_compact:
            for expired_number in self._written.keys() - {
                version.number for version in (*live, latest)
            }:
                self._written.pop(expired_number).remove()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch; empty if there is none."""
        live, _ = _replay_versions(list_complete_versions(spark, self.folder))
        stored_df = self._scan(spark, live)
        return self.merge(stored_df) if len(live) > 1 else stored_df

    def expired(self, spark: SparkSession) -> list[str]:
        """Return the paths of versions that readers no longer need, for their owner to delete."""
        _, superseded = _replay_versions(list_complete_versions(spark, self.folder))
        return [version.path for compacted in superseded[:-1] for version in compacted]

    def _worth_merging(self, spark: SparkSession, live: list[Version]) -> list[Version]:
        """Select the latest versions to compact, stopping at one far larger than all later ones."""
        sizes = [get_size_bytes(spark, version.path) for version in live]
        start = len(live) - 1
        while start and sizes[start - 1] <= _SIZE_RATIO * sum(sizes[start:]):
            start -= 1
        return live[start:]

    def _scan(self, spark: SparkSession, versions: list[Version]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table that writes each batch independently to its own subfolder."""

    folder: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Publish one batch, skipping it if it is already committed."""
        folder = f"{self.folder}/batch-{batch_id:09d}"
        if not list_complete_versions(df.sparkSession, folder):
            publish(df, folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed batches."""
        batches = list_complete_versions(spark, f"{self.folder}/batch-*")
        return spark.read.schema(self.schema).parquet(
            *(batch.path for batch in batches)
        )


def _get_batch_ids(version: Version) -> range:
    """Return the range of batch ids covered by an `IncrementalTable` version."""
    kind, *bounds = version.tag.split("-")
    return range(0 if kind == _WHOLE else int(bounds[0]), int(bounds[-1]) + 1)


def _replay_versions(
    versions: list[Version],
) -> tuple[list[Version], list[list[Version]]]:
    """Return a table's live versions and the versions superseded by each compaction."""
    live, superseded = [], []
    for version in versions:
        retained = [
            old
            for old in live
            if _get_batch_ids(old).stop <= _get_batch_ids(version).start
        ]
        if compacted := live[len(retained) :]:
            superseded.append(compacted)
        live = [*retained, version]
    return live, superseded
