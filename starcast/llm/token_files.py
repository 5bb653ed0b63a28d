"""Write a corpus as compressed token ids, and read it back.

Each task writes its range of documents to uniquely named files in the `pfor` format. A Parquet
manifest lists the files from successful task attempts, with each file's offset in the global token
stream. Orphaned files from failed or duplicate attempts are therefore never read.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from starcast.llm.arrays import binary_array, bounded_slices
from starcast.llm.pfor import DOCUMENT_DTYPE, TokenFile, TokenFileBuilder
from starcast.llm.tasks import (
    CHUNK_BYTES,
    ddl_to_arrow_schema,
    document_id,
    iter_text_chunks,
    text_hash,
    sanitized_text,
)
from starcast.llm.tokenizer import TOKEN_ID_DTYPE, Encoder, broadcast_encoder
from starcast.session import shuffle_partitions
from starcast.sources.files import qualify_path
from starcast.sources.scratch import materialize, temporary_scratch
from starcast.sources.versions import current_path, new_version

_WRITTEN_FILES_SCHEMA = "part INT, file STRING, before BIGINT, n_tokens BIGINT"
_DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
_IDS_PER_READ = 1 << 18

# Hadoop URI schemes that have a different name in PyArrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@temporary_scratch()
def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    *,
    end_id: int,
    percentile: float = 90,
    ids_per_file: int = 1 << 25,
) -> None:
    """Tokenize all texts, append `end_id` to each, and publish them as a new version of `folder`.

    Documents are sorted by ascending `doc_id`, nulls first, with ties broken by text hash.
    Duplicate rows are preserved. A null or empty text is stored as just `end_id`, and no text is
    split across files. Empty input writes no token files. Other columns are ignored. The folder
    must be a mounted path, or a URI that both Spark and PyArrow can access.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must lie above 0 and not above 100")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)
    arrow_schema = ddl_to_arrow_schema(_WRITTEN_FILES_SCHEMA)
    # Include the input partition in the sort key so heavily duplicated rows can span tasks.
    sorted_df = (
        docs.select(
            document_id(),
            text_hash(),
            spark_partition_id().alias("part"),
            sanitized_text(),
        )
        .orderBy("doc_id", "text_hash", "part")
        .select("doc_id", "text")
    )
    with new_version(
        docs.sparkSession, qualify_path(docs.sparkSession, folder)
    ) as path:

        def write_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            token_offset = 0
            filesystem, directory = _resolve_filesystem(path)
            for builder in _build_token_files(
                batches, encoder.value, end_id, percentile, ids_per_file
            ):
                filename = (
                    f"{partition_id:06d}-{token_offset:012d}-{uuid.uuid4().hex}.pfor"
                )
                filesystem.create_dir(directory)
                with filesystem.open_output_stream(f"{directory}/{filename}") as file:
                    builder.write(file)
                yield pa.record_batch(
                    [[partition_id], [filename], [token_offset], [builder.n_tokens]],
                    schema=arrow_schema,
                )
                token_offset += builder.n_tokens

        files_df = materialize(sorted_df.mapInArrow(write_range, _WRITTEN_FILES_SCHEMA))
        _build_manifest(files_df).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    The ids are little-endian unsigned 32-bit integers packed into one binary value.
    """
    path = current_path(spark, folder)
    arrow_schema = ddl_to_arrow_schema(_DOCUMENT_SCHEMA)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, directory = _resolve_filesystem(path)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(f"{directory}/{entry['file']}") as file:
                for columns in _documents(TokenFile(file), entry["start"]):
                    yield pa.record_batch(columns, schema=arrow_schema)

    manifest_df = spark.read.parquet(f"{path}/manifest")
    return manifest_df.repartition(shuffle_partitions(spark)).mapInArrow(
        read_files, _DOCUMENT_SCHEMA
    )


def _build_token_files(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    percentile: float,
    ids_per_file: int,
) -> Iterator[TokenFileBuilder]:
    builder = TokenFileBuilder(percentile)
    for chunk in iter_text_chunks(batches, min(2 * CHUNK_BYTES, ids_per_file)):
        ids, offsets = encoder.encode(chunk["text"], end_id)
        documents = np.empty(len(chunk), DOCUMENT_DTYPE)
        documents["doc_id"] = chunk["doc_id"].fill_null(0)
        documents["has_id"] = chunk["doc_id"].is_valid()
        documents["n_tokens"] = np.diff(offsets)
        builder.add(documents, ids)
        if builder.n_tokens >= ids_per_file:
            yield builder
            builder = TokenFileBuilder(percentile)
    if builder.n_tokens:
        yield builder


def _build_manifest(files_df: DataFrame) -> DataFrame:
    """Compute each file's global token offset. The window covers only one row per write task."""
    totals_df = files_df.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    file_offset = (col("earlier") + col("before")).alias("start")
    joined_df = files_df.join(totals_df.withColumn("earlier", partition_offset), "part")
    return joined_df.select("file", file_offset, "n_tokens")


def _documents(file: TokenFile, file_offset: int) -> Iterator[list]:
    for row_slice in bounded_slices(file.offsets, _IDS_PER_READ):
        documents = file.documents[row_slice]
        offsets = file.offsets[row_slice.start : row_slice.stop + 1]
        ids = file.ids(offsets[0], offsets[-1]).astype(TOKEN_ID_DTYPE, copy=False)
        yield [
            pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            file_offset + offsets[:-1],
            np.diff(offsets),
            binary_array(ids, offsets - offsets[0]),
        ]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
