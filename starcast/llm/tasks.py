"""Running NumPy steps on the texts of a table, a bounded chunk at a time."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.llm.arrays import bounded_slices, run_start_mask, string_buffers

Batches = Iterator[pa.RecordBatch]

# Working arrays take some tens of bytes per byte of text, so this keeps a task's memory small.
CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# A batch ends with the row that passes its limit, so the limit stays this far below whole chunks.
_BATCH_HEADROOM_BYTES = 1 << 17


def sanitized_text() -> Column:
    """The `text` column, empty where it is null and with broken UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_id() -> Column:
    """The `doc_id` column as a 64-bit number."""
    return col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """A hash that tells apart different texts under the same `doc_id`."""
    return xxhash64(sanitized_text()).alias("text_hash")


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema in DDL."""
    return to_arrow_schema(StructType.fromDDL(schema))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand rows to Python in batches of a few chunks, unless the session names a size.

    Texts fill the default of 64 MB, and a task holds several copies of a batch outside the heap.
    The setting lasts for the session, so no operator makes it; the ready-made jobs do.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 4 * CHUNK_BYTES - _BATCH_HEADROOM_BYTES)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The rows in chunks of at most `limit` bytes of `text`. A longer text stands alone."""
    # A worker outlives its tasks, and its allocators keep what earlier ones have freed.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    for batch in batches:
        for rows in bounded_slices(string_buffers(batch["text"])[1], limit):
            yield batch[rows]


def map_chunks(
    rows: DataFrame,
    step: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `step` to chunks of rows with a `text`. It yields the columns of batches of results."""

    def run(batches: Batches) -> Iterator[Sequence]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            yield from step(chunk)

    run.__name__ = step.__name__
    return map_batches(rows, run, schema)


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `step` to the batches of each task. It yields the columns of batches of results."""
    layout = ddl_to_arrow_schema(schema)

    def run(batches: Batches) -> Batches:
        for columns in step(batches):
            yield pa.record_batch(list(columns), schema=layout)

    run.__name__ = step.__name__
    return rows.mapInArrow(run, schema)


def map_buckets(
    held: DataFrame,
    passing: DataFrame,
    buckets: int,
    step: Callable[[pa.RecordBatch, Batches], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Per `bucket`, a number below `buckets`: apply `step` to its held rows and its passing ones.

    The held rows come as one batch and must fit in memory. The others come a batch at a time, and
    may be any number; without any, `step` is not called.
    """
    none_held = pa.RecordBatch.from_pylist([], to_arrow_schema(held.schema))

    def run(batches: Batches) -> Iterator[Sequence]:
        holding = {}
        for (bucket, passes), rows in group_sorted_batches(batches, "bucket", "passes"):
            side = "passing" if passes else "held"
            unpacked = (pa.RecordBatch.from_struct_array(batch[side]) for batch in rows)
            if passes:
                yield from step(holding.pop(bucket, none_held), unpacked)
            else:
                holding = {bucket: pa.concat_batches(unpacked)}

    def as_side(rows: DataFrame, side: str) -> DataFrame:
        passes = lit(side == "passing").alias("passes")
        return rows.select(col("bucket").cast("int"), passes, struct("*").alias(side))

    run.__name__ = step.__name__
    both = as_side(held, "held").unionByName(
        as_side(passing, "passing"), allowMissingColumns=True
    )
    ordered = both.repartitionById(buckets, "bucket").sortWithinPartitions(
        "bucket", "passes"
    )
    return map_batches(ordered, run, schema)


def group_sorted_batches(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple, Batches]]:
    """For rows that come sorted by `keys` without nulls: each value of the keys, with its rows."""

    def cut() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            starts = np.flatnonzero(
                np.any([run_start_mask(column) for column in columns], axis=0)
            )
            for start, end in pairwise([*starts, len(batch)]):
                yield tuple(column[start].item() for column in columns), batch[
                    start:end
                ]

    for value, run in groupby(cut(), itemgetter(0)):
        yield value, map(itemgetter(1), run)


def apply_text_udf(step: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """A column that `step` computes from chunks of `text`, one value per text."""

    def run(texts: pa.Array) -> pa.Array:
        chunks = bounded_slices(string_buffers(texts)[1], CHUNK_BYTES)
        return pa.concat_arrays([step(texts[rows]) for rows in chunks])

    run.__name__ = step.__name__
    return arrow_udf(run, result_type)(sanitized_text())


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its code. A worker keeps it from task to task."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


class _PickleByValueWrapper:
    """Unpickles to the wrapped value, also where its class cannot be imported."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
