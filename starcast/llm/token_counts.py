"""Count tokens per document without encoding the documents."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, least, lit, sequence

from starcast.llm.tokenizer import TOKEN_ID_DTYPE, broadcast_encoder
from starcast.llm.vocabulary import HEAD_TERMS, count_terms, sum_over_terms
from starcast.llm.words import Terms
from starcast.session import shuffle_partitions
from starcast.sources.scratch import materialize

# Duplicate rows are aggregated once, then redistributed across tasks in groups of this size.
_MAX_COPIES_PER_GROUP = 10_000


def count_tokens(
    docs: DataFrame, tokenizer: str, *, head_terms: int = HEAD_TERMS
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 `n_bytes` and `n_tokens` (without added special tokens).

    Tokens are counted once per distinct pre-token in the corpus. Those counts are joined to each
    document's pre-token frequencies and summed, so a document's token ids are never materialized.

    Null and empty texts have zero bytes and tokens, and long texts are not truncated. Duplicate
    rows, and rows with a shared or null `doc_id`, each get their own count. Empty input gives empty
    output, and other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def pre_tokenize(texts: pa.Array) -> Terms:
        return encoder.value.pre_tokens(texts)

    @arrow_udf("long")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        encoded = encoder.value.pieces(pre_tokens)
        return pa.array(
            [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded], pa.int64()
        )

    vocabulary_df = materialize(
        count_terms(docs, pre_tokenize).withColumn("pieces", count_pieces("term"))
    )
    group_size = least(col("copies") - col("dealt"), lit(_MAX_COPIES_PER_GROUP))
    return (
        sum_over_terms(docs, pre_tokenize, vocabulary_df, head_terms)
        .withColumn(
            "dealt", expr(f"explode(sequence(0, copies - 1, {_MAX_COPIES_PER_GROUP}))")
        )
        .repartition(
            shuffle_partitions(docs.sparkSession), "doc_id", "text_hash", "dealt"
        )
        .withColumn("copy", explode(sequence(lit(1), group_size)))
        .select("doc_id", "n_bytes", col("pieces").cast("long").alias("n_tokens"))
    )
