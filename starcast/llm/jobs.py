"""Prebuilt jobs over a data directory with `documents`, `labels` and `benchmark` tables.

Each job applies one operator to all documents and returns a compact row per document or chunk.
Token ids and lists are reported as checksums. The last two jobs take conversations and embeddings
as DataFrames instead of reading the directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
)

from starcast.llm.decontamination import find_contamination
from starcast.llm.hard_negatives import mine_hard_negatives
from starcast.llm.jaccard import jaccard_join
from starcast.llm.language_id import fit_language_identifier
from starcast.llm.language_model import fit_context_mixing, fit_unigrams
from starcast.llm.line_labels import fit_line_model, label_lines
from starcast.llm.packing import (
    chunk_documents,
    read_sequences,
    split_sequences,
    write_sequences,
)
from starcast.llm.prefix_trie import build_prefix_trie, hash_ends
from starcast.llm.quality import QualityModel, fit_quality
from starcast.llm.sharding import assign_shards, write_shards
from starcast.llm.tasks import document_id, limit_arrow_batch_size, sanitized_text
from starcast.llm.token_counts import count_tokens
from starcast.llm.token_files import read_token_files, write_token_files
from starcast.llm.tokenizer import get_tokenizer_path
from starcast.llm.toxicity import ToxicityModel, fit_toxicity
from starcast.llm.vector_blocks import write_vector_blocks
from starcast.sources.scratch import output_folder
from starcast.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
CONTEXT_LIMIT = 2048
SEQUENCE_LENGTH = 1024
SHARDS = 16
SCORE_THRESHOLD = 0.7
ANCHOR_SPACING = 50

# Holdout fold for each model, as (number of folds, holdout fold index).
QUALITY_FOLD = (4, 2)
TOXICITY_FOLD = (3, 1)
LANGUAGE_FOLD = (7, 2)
IDENTIFIER_FOLD = (4, 2)


def held_out(fold: tuple[int, int]) -> Column:
    """Flag holdout rows by the CRC-32 of `doc_id` as a string. Null ids are never held out."""
    n_folds, fold_index = fold
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold_index).alias("held_out")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table and limit the session's Arrow batch size."""
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding its holdout fold."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(QUALITY_FOLD))
    return fit_quality(read_documents(spark, data_dir), labels)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labelled documents, excluding its holdout fold."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(TOXICITY_FOLD))
    return fit_toxicity(read_documents(spark, data_dir), labels)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into chunks that fit in a training sequence."""
    return chunk_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_LENGTH, end_id=END_ID
    )


def store_sequences(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write documents as packed training sequences and return one row per stored chunk."""
    write_sequences(build_training_pieces(docs), SEQUENCE_LENGTH, output_dir)
    chunks = split_sequences(read_sequences(docs.sparkSession, output_dir))
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def build_token_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids and read back one row per document."""
    output_dir = f"{output_folder(spark, output)}/tokens"
    docs = read_documents(spark, data_dir)
    write_token_files(
        docs, output_dir, get_tokenizer_path(WORD_TOKENIZER), end_id=END_ID
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def label_content_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document's lines as content or boilerplate, and flag the documents to keep."""
    docs = read_documents(spark, data_dir)
    return label_lines(docs, fit_line_model(docs)).drop("line_is_content", "content")


def measure_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matched items."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the context limit."""
    counts = count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with an additive model of its surface statistics."""
    docs = read_documents(spark, data_dir)
    return with_predictions(quality_model(spark, data_dir).score(docs), QUALITY_FOLD)


def compute_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context mixing and a unigram baseline."""
    docs = read_documents(spark, data_dir)
    train_docs = docs.where(~held_out(LANGUAGE_FOLD))
    unigrams = fit_unigrams(train_docs)
    base = unigrams.score(docs).alias("base")
    mixed = fit_context_mixing(train_docs).score(docs)
    mixed = mixed.withColumnRenamed("doc_id", "id").alias("mixed")
    return base.join(
        mixed, expr("doc_id <=> id AND base.text_hash = mixed.text_hash")
    ).select(
        "doc_id",
        held_out(LANGUAGE_FOLD),
        "n_tokens",
        "n_known",
        lit(unigrams.n_tokens).cast("long").alias("train_tokens"),
        col("base.log10_probability").alias("base_score"),
        col("mixed.log10_probability").alias("score"),
        "bits_per_byte",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as packed training sequences and return each chunk's position."""
    output_dir = f"{output_folder(spark, output)}/sequences"
    return store_sequences(read_documents(spark, data_dir), output_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity based on the abusive clauses it contains."""
    docs = read_documents(spark, data_dir)
    return with_predictions(toxicity_model(spark, data_dir).score(docs), TOXICITY_FOLD)


def find_jaccard_components(
    spark: SparkSession, data_dir: str, count_links: bool = False
) -> DataFrame:
    """Group exact and near-duplicate documents into connected components.

    `count_links` also counts each document's edges, which is quadratic in the size of a
    near-duplicate cluster.
    """
    return jaccard_join(read_documents(spark, data_dir), count_links=count_links)


def shard_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write documents to balanced shards and return one row per stored document.

    Shard row counts differ by at most one; the `law` column identifies this guarantee. A row's
    shard also depends on the other rows, so no assignment is guaranteed when shards are added and
    `grown_shard` is null.
    """
    output_dir = f"{output_folder(spark, output)}/shards"
    docs = read_documents(spark, data_dir).withColumn("doc_id", document_id())
    return write_shards(assign_shards(docs, SHARDS), output_dir).select(
        "doc_id",
        (octet_length(sanitized_text()).cast("long") + 1).alias("size"),
        crc32(sanitized_text().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a byte-level model fit without the holdout fold."""
    docs = read_documents(spark, data_dir)
    identifier = fit_language_identifier(docs.where(~held_out(IDENTIFIER_FOLD)))
    predictions = identifier.identify(docs)
    return predictions.select("doc_id", held_out(IDENTIFIER_FOLD), "lang_pred", "score")


def build_trie_nodes(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Return prefix trie nodes with token savings and a hash of the conversations ending there."""
    nodes, ends = build_prefix_trie(turns, members)
    return nodes.join(hash_ends(ends), "node_id", "left").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        "saved_tokens",
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def mine_training_triples(
    embeddings: DataFrame, output: str | None = None
) -> DataFrame:
    """Write all vectors as blocks and mine hard negatives, using every 50th id as an anchor."""
    output_dir = f"{output_folder(embeddings.sparkSession, output)}/vector_blocks"
    blocks = write_vector_blocks(embeddings, output_dir)
    return mine_hard_negatives(blocks, lambda vec_id: vec_id % ANCHOR_SPACING == 0)


def with_predictions(scores: DataFrame, fold: tuple[int, int]) -> DataFrame:
    """Return `doc_id`, `held_out`, `score` and `predicted` (1 if the score meets the threshold)."""
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(fold), "score", predicted)
