"""Exact Jaccard similarity self-join of documents, implemented as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A times its transpose gives all pairwise overlaps.
Only the tiles of that product in which a pair can meet the threshold are computed:

1. Identical shingle sets are deduplicated into one row that represents all copies.
2. A is partitioned into column `stripes`. Each stripe counts column frequencies and drops columns
   that occur in a single row, since they add to no overlap. Rows left with too few columns for
   their size are also dropped.
3. Prefix filtering: similar rows must share a column in their prefixes (their rarest columns). Each
   such column maps to one host (a blocking key), and a row is assigned to the hosts of its prefix,
   subject to length and positional filters. Columns that occur in mostly the same rows share a
   host, which keeps row replication low.
4. Each host's rows are split into bounded blocks, and each pair of blocks forms a tile. Rows with
   no possible match in a tile are pruned using small sketches that never underestimate an overlap.
5. A task multiplies the two blocks and discards pairs whose overlap is too small for their sizes.

A tile emits only link counts and a spanning tree, never the pairs. Counting the links among n
distinct near-duplicates of one text still takes O(n^2) operations. Finding only the connected
components is cheaper: a few sampled tiles connect most of such a cluster, and only the rows left
outside its largest component are then compared with all the others.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    max_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.llm.arrays import list_array, offsets_to_run_ids, mix64
from starcast.llm.components import connected_components
from starcast.llm.incidence import (
    FREQUENCY_DOUBLING_OFFSET,
    PLACEMENT_COLUMNS,
    HOST_LIST_COLUMNS,
    link_tile,
    prefilter_tiles,
    shingle_rows,
    sketch_rows,
)
from starcast.llm.stripes import (
    ENTRY_SCHEMA,
    SHUFFLE_BLOCK_SCHEMA,
    STRIPE_SCHEMA,
    ColumnFrequencies,
    split_into_shuffle_blocks,
    partition_into_stripes,
    build_deduplicated_batches,
    extract_shared_entries,
)
from starcast.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    ddl_to_arrow_schema,
    document_id,
    map_batches,
    map_chunks,
    broadcast_with_code,
    iter_text_chunks,
    text_hash,
    sanitized_text,
)
from starcast.llm.vocabulary import select_most_frequent
from starcast.operators.lookup import lookup
from starcast.session import shuffle_partitions
from starcast.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75
BLOCK_ROWS = 768

_ENTRIES_PER_STRIPE = 3_000_000

# With more buckets, a batch would have too few cells per bucket to amortize shuffle row overhead.
_MAX_BUCKETS = 1 << 15

# When sizing blocks, a long row counts as one extra row per this many entries.
_ENTRIES_PER_ROW = 512

# Hosts with at most this many blocks are multiplied in full even when links are not counted.
_SMALL_HOST_BLOCKS = 8

# One in `_PROBE_RATE` entries is sampled, and columns seen at least `_HOT_COUNT_THRESHOLD` times
# are treated as hot. This affects stripe balance and prefix order, but never the result.
_PROBE_RATE = 128
_HOT_COUNT_THRESHOLD = 8
_MAX_HOT_COLUMNS = 1 << 20

# Up to this many of the most frequent texts are deduplicated before the shuffle, the rest after it.
_MAX_DUPLICATED_TEXTS = 1 << 19

# A group hosts an entry shared with other groups only if about this fraction of its rows have it.
_HOSTING_SHARE = 0.25


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and, if `count_links`, `n_links` for each row.

    Texts are split on whitespace and lowercased (ASCII only). Each text becomes a set of distinct
    shingles, or a single shingle if it has fewer than `shingle_words` words. Two rows are linked if
    their Jaccard similarity is at least `threshold`. `component_id` is the minimum `doc_id` in the
    connected component. `block_rows` controls the tile size and does not affect the result.

    Null, empty and blank texts have no shingles or links, and long texts are not truncated.
    Duplicate rows are linked to each other, but a shared `doc_id` alone does not create a link.
    `component_id` is null only if every `doc_id` in the component is null. Empty input returns no
    rows, and other columns are ignored.
    """
    joined = _assign_components(
        docs, shingle_words, threshold, block_rows, count_links
    ).selectExpr(
        "key.doc_id", "size AS n_shingles", "first.doc_id AS component_id", "n_links"
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each `jaccard_join` component, with all columns.

    Rows with the same `doc_id` and text are deduplicated. Texts without words are otherwise kept.
    """
    components = _assign_components(
        docs, shingle_words, threshold, block_rows, count_links=False
    )
    keyed = docs.select(struct("*").alias("row"), document_id(), text_hash())
    distinct = keyed.select("row", _key()).dropDuplicates(["key"])
    return distinct.join(components.where("key = first"), "key", "semi").select("row.*")


def _key() -> Column:
    """Build the document key, which sorts by `doc_id` with nulls last.

    The key is cast to the type it has when read back from storage. Otherwise a join would add an
    implicit cast and reshuffle the texts.
    """
    key = struct(isnull("doc_id"), "doc_id", "text_hash")
    return key.cast(
        "STRUCT<unnamed: BOOLEAN, doc_id: BIGINT, text_hash: BIGINT>"
    ).alias("key")


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    block_rows: int,
    count_links: bool,
) -> DataFrame:
    """Return each document's `key`, `size`, `n_links` and its component's minimum key, `first`."""
    if shingle_words < 1 or block_rows < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Sizes must be at least 1, and the threshold above 0 and at most 1"
        )
    bound = Fraction(threshold).limit_denominator(10**6)
    doc_rows = materialize(_map_documents_to_rows(docs, shingle_words)).withColumn(
        "key", _key()
    )
    shingle_sets = doc_rows.where("size > 0").groupBy("row", "size")
    shingle_sets = materialize(
        shingle_sets.agg(count("*").alias("copies"), F.min("key").alias("first"))
    )
    candidates = _select_candidate_rows(
        _find_shared_entries(docs, doc_rows, shingle_words), bound
    )
    rows = materialize(candidates.join(shingle_sets.select("row", "copies"), "row"))
    links = _find_links(rows, bound, block_rows, count_links)

    labels = connected_components(links.select("row", "root")).toDF("row", "label")
    link_counts = (
        links.groupBy("row").agg(F.sum("links").alias("links")).join(labels, "row")
    )
    linked_sets = materialize(
        shingle_sets.join(link_counts, "row", "left")
        .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
        .where("n_links > 0")
        .selectExpr("row", "n_links", "first", "coalesce(label, row) AS label")
    )
    min_keys = materialize(
        linked_sets.groupBy("label").agg(F.min("first").alias("first"))
    )
    components = materialize(
        lookup(linked_sets.drop("first"), min_keys, "label").drop("label")
    )
    return lookup(
        doc_rows.select("doc_id", "key", "row", "size"), components, "row"
    ).selectExpr(
        "key", "size", "zeroifnull(n_links) AS n_links", "coalesce(first, key) AS first"
    )


def _map_documents_to_rows(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Map each document to its matrix `row` id, its `size` and a sample of columns, `probe`."""

    def summarize_chunk(chunk: pa.RecordBatch) -> Iterator[tuple]:
        rows = shingle_rows(chunk["text"], shingle_words)
        salts = mix64(np.asarray(chunk["salt"]).cumsum())[
            offsets_to_run_ids(rows.offsets)
        ]
        sample_idx = np.flatnonzero(
            mix64(rows.columns.view(np.uint64) + salts) % _PROBE_RATE == 0
        )
        sample = list_array(
            rows.columns[sample_idx], np.searchsorted(sample_idx, rows.offsets)
        )
        yield chunk["doc_id"], chunk["text_hash"], rows.name_array(), np.diff(
            rows.offsets
        ), sample

    salt = xxhash64("doc_id").alias("salt")
    texts = docs.select(document_id(), text_hash(), salt, sanitized_text())
    schema = (
        "doc_id BIGINT, text_hash BIGINT, row BINARY, size BIGINT, probe ARRAY<BIGINT>"
    )
    return map_chunks(texts, summarize_chunk, schema)


def _find_shared_entries(
    docs: DataFrame, doc_rows: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each `row` with its `size` and possibly shared `entries`, once per batch it is in."""
    spark = docs.sparkSession
    stripe_schema = ddl_to_arrow_schema(STRIPE_SCHEMA)
    sample_counts = (
        doc_rows.select(explode("probe").alias("column")).groupBy("column").count()
    )
    frequent = materialize(
        sample_counts.toDF("column", "n").where(col("n") >= _HOT_COUNT_THRESHOLD)
    )
    hot_counts = (
        select_most_frequent(frequent, _MAX_HOT_COLUMNS).toArrow().sort_by("column")
    )
    hot_columns = broadcast_with_code(
        spark,
        ColumnFrequencies(
            hot_counts["column"].to_numpy(), hot_counts["n"].to_numpy() * _PROBE_RATE
        ),
    )
    total_entries = doc_rows.agg(zeroifnull(F.sum("size"))).first()[0]
    n_buckets = min(shuffle_partitions(spark), _MAX_BUCKETS)
    n_stripes = n_buckets * (total_entries // (n_buckets * _ENTRIES_PER_STRIPE) + 1)

    def emit_shuffle_blocks(batches: Batches) -> Iterator[Iterable]:
        chunks = (chunk["text"] for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES))
        start_id = TaskContext.get().partitionId() << 20
        for batch_id, rows in enumerate(
            build_deduplicated_batches(chunks, shingle_words), start=start_id
        ):
            yield split_into_shuffle_blocks(
                rows, batch_id, hot_columns.value, n_buckets
            )

    def split_bucket(batches: Batches) -> Iterator[list]:
        return (
            row for batch in batches for row in partition_into_stripes(batch, n_stripes)
        )

    def count_columns(batches: Batches) -> Iterator[tuple]:
        if n_stripes == n_buckets:
            stripe_batches = (
                pa.record_batch(row, schema=stripe_schema)
                for row in split_bucket(batches)
            )
            batches = sorted(stripe_batches, key=lambda row: row["stripe"][0].as_py())
        return extract_shared_entries(batches, hot_columns.value)

    # Sort so that row numbering is deterministic across task retries.
    texts = (
        _drop_frequent_duplicates(docs, doc_rows)
        .sortWithinPartitions("text_hash")
        .select("text")
    )
    shuffled = map_batches(
        texts, emit_shuffle_blocks, SHUFFLE_BLOCK_SCHEMA
    ).repartitionById(n_buckets, "bucket")
    if n_stripes > n_buckets:
        # The buckets do not fit in memory, so order stripes with Spark's sort, which can spill.
        shuffled = map_batches(
            shuffled, split_bucket, STRIPE_SCHEMA
        ).sortWithinPartitions("stripe")
    entries = sort_array(collect_list("entry")).alias("entries")
    return (
        map_batches(shuffled, count_columns, ENTRY_SCHEMA)
        .repartition("number")
        .groupBy("number")
        .agg(F.max("row").alias("row"), F.max("size").alias("size"), entries)
        .where(size("entries") > 0)
        .drop("number")
    )


def _drop_frequent_duplicates(docs: DataFrame, doc_rows: DataFrame) -> DataFrame:
    """Deduplicate the most frequent texts, keeping the rows with each text's minimum `doc_id`."""
    duplicates = materialize(
        doc_rows.groupBy("text_hash")
        .agg(
            *map(
                expr, ("count(*) n", "min(doc_id) sender", "min(row) = max(row) alike")
            )
        )
        .where("n > 1 AND alike")
    )
    representatives = broadcast(select_most_frequent(duplicates, _MAX_DUPLICATED_TEXTS))
    texts = docs.select(document_id(), text_hash(), sanitized_text())
    return texts.join(representatives, "text_hash", "left").where(
        "sender IS NULL OR doc_id = sender"
    )


def _select_candidate_rows(rows: DataFrame, bound: Fraction) -> DataFrame:
    """Keep distinct rows with enough shared entries, adding `prefix` length, `group` and `sketch`.

    The group is the first prefix entry that is at least half as frequent as the last one.
    Near-duplicates usually get the same group, even if their edits share rare shingles with other
    documents.
    """
    min_overlap = f"({bound.numerator} * size - 1) DIV {bound.denominator} + 1"
    return (
        rows.withColumn("prefix", expr(f"int(size(entries) - ({min_overlap}) + 1)"))
        .where("prefix > 0")
        .selectExpr(
            "*",
            f"filter(entries, e -> e > entries[prefix - 1] - {FREQUENCY_DOUBLING_OFFSET})[0] AS group",
        )
        .dropDuplicates(["row"])
        .withColumn("sketch", arrow_udf(sketch_rows, "binary")("entries"))
    )


def _explode_prefixes(rows: DataFrame, bound: Fraction, block_rows: int) -> DataFrame:
    """Explode each row's prefix into one record per `entry`, along with the row's `load`.

    Two rows can overlap only from their first common entry onward, which bounds the size of a match
    first found at that position. An entry is `inner` if that bound is at least the row's own size,
    so the smaller of two similar rows is always inner at their first common entry.
    """
    scaled_suffix_length = (
        f"{bound.numerator + bound.denominator}L * (n_entries - position)"
    )
    return (
        rows.selectExpr(
            *("row", "size", "group"),
            f"least(1 + size(entries) DIV {_ENTRIES_PER_ROW}, {block_rows}) AS load",
            "size(entries) AS n_entries",
            "posexplode(slice(entries, 1, prefix)) AS (position, entry)",
        )
        .withColumn(
            "largest_partner",
            expr(f"{scaled_suffix_length} DIV {bound.numerator} - size"),
        )
        .withColumn("inner", expr("largest_partner >= size"))
    )


def _assign_entry_hosts(prefixes: DataFrame) -> DataFrame:
    """Assign a `host` to each `entry` that can yield a pair, with size bounds from its inner rows.

    An entry dominated by one group is hosted by that group. Any other entry uses the minimum hash
    of its inner rows, so entries from the same passage get the same host.
    """
    is_majority = "2 * top.n > n"
    meets_group_share = (
        f"top.n >= {_HOSTING_SHARE} * pow(2, top.group / {FREQUENCY_DOUBLING_OFFSET})"
    )
    return (
        prefixes.groupBy("entry", "group")
        .agg(
            count("*").alias("n"),
            expr("min(size) FILTER (WHERE inner) AS smallest"),
            expr("max(largest_partner) FILTER (WHERE inner) AS largest"),
            expr("min(xxhash64(row)) FILTER (WHERE inner) AS least"),
        )
        .groupBy("entry")
        .agg(
            F.sum("n").alias("n"),
            F.max(struct("n", "group")).alias("top"),
            F.min("smallest").alias("smallest"),
            F.max("largest").alias("largest"),
            F.min("least").alias("least"),
        )
        .where("n > 1 AND least IS NOT NULL")
        .selectExpr(
            *("entry", "smallest", "largest"),
            f"if(top.n = n OR {is_majority} AND {meets_group_share}, top.group, least) AS host",
        )
    )


def _assign_rows_to_hosts(
    rows: DataFrame, bound: Fraction, block_rows: int
) -> DataFrame:
    """Assign each row to every `host` where it may have a match.

    At least one row of a pair must be `inner`. A row's `home` is its group if it is inner at that
    host, and otherwise a value derived from its own hash.
    """
    prefixes = _explode_prefixes(rows, bound, block_rows)
    is_inner_in_group = "bool_or(inner AND host = group) OVER (PARTITION BY row)"
    return (
        lookup(prefixes, materialize(_assign_entry_hosts(prefixes)), "entry")
        .where("smallest <= largest_partner AND size <= largest")
        .groupBy("row", "group", "load", "host")
        .agg(bool_or("inner").alias("inner"))
        .selectExpr(
            "row",
            "load",
            "host",
            "inner",
            f"if({is_inner_in_group}, group, ~xxhash64(row)) AS home",
        )
    )


def _with_block_counts(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Add each host's inner and outer block counts, dropping hosts with no inner rows."""
    assignments = materialize(assignments)
    block_counts = assignments.groupBy("host").agg(
        expr(f"ceil(sum(if(inner, load, 0)) / {block_rows}) AS n_inner"),
        expr(f"ceil(sum(if(inner, 0, load)) / {block_rows}) AS n_outer"),
    )
    return lookup(assignments, materialize(block_counts), "host", reuse=True).where(
        "n_inner > 0"
    )


def _build_all_tiles(assignments: DataFrame) -> DataFrame:
    """Pair each row's `block` with every `other` block of its host, except outer-outer pairs."""
    block = "if(inner, pmod(xxhash64(row), n_inner), n_inner + pmod(xxhash64(row), n_outer))"
    other_blocks = "explode(sequence(0, n_inner - 1 + if(inner, n_outer, 0)))"
    return assignments.selectExpr(
        "row", "home", "host", f"{block} AS block", f"{other_blocks} AS other"
    )


def _build_sample_tiles(assignments: DataFrame) -> DataFrame:
    """Partition rows into blocks by two independent hashes, pairing each block only with itself."""
    blocks = (
        "transform(array(0, 1), n -> 2 * pmod(xxhash64(n, row), n_inner + n_outer) + n)"
    )
    return assignments.selectExpr(
        "row", "home", "host", f"explode({blocks}) block"
    ).select("*", "block")


def _find_links(
    rows: DataFrame, bound: Fraction, block_rows: int, count_links: bool
) -> DataFrame:
    """Return materialized edges from `row` to `root` that span all connected components.

    The `links` counts are exact only if `count_links` is set.
    """
    assignments = _with_block_counts(
        _assign_rows_to_hosts(rows, bound, block_rows), block_rows
    )
    if count_links:
        host_lists = collect_list("host"), collect_list(when(col("inner"), col("host")))
        rows_with_hosts = rows.join(
            assignments.groupBy("row").agg(*host_lists).toDF("row", *HOST_LIST_COLUMNS),
            "row",
        )
    else:
        # Finding the same pair at several hosts does not change the components.
        rows_with_hosts = rows.withColumns(
            dict.fromkeys(HOST_LIST_COLUMNS, array().cast("ARRAY<BIGINT>"))
        )

    def compute_links(tiles: DataFrame) -> DataFrame:
        return _multiply(rows_with_hosts, _prune_tile_rows(rows, tiles, bound), bound)

    is_large_host = col("n_inner") > _SMALL_HOST_BLOCKS
    if count_links or assignments.where(is_large_host).isEmpty():
        return compute_links(_build_all_tiles(assignments))
    initial_links = compute_links(
        _build_all_tiles(assignments.where(~is_large_host)).union(
            _build_sample_tiles(assignments.where(is_large_host))
        )
    )
    labels = connected_components(initial_links.select("row", "root")).toDF(
        "row", "label"
    )
    large_host_rows = materialize(
        assignments.where(is_large_host).join(labels, "row", "left")
    )
    component_sizes = (
        large_host_rows.where("label IS NOT NULL").groupBy("host", "label").count()
    )
    largest_components = materialize(
        component_sizes.groupBy("host").agg(max_by("label", "count").alias("largest"))
    )
    reassigned = lookup(large_host_rows, largest_components, "host").selectExpr(
        "row", "home", "load", "host", "(label = largest) IS NOT TRUE AS inner"
    )
    return initial_links.union(
        compute_links(_build_all_tiles(_with_block_counts(reassigned, block_rows)))
    )


def _prune_tile_rows(rows: DataFrame, tiles: DataFrame, bound: Fraction) -> DataFrame:
    """Drop rows from tiles where their sketches rule out any match."""

    def prefilter_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            candidates = (
                batch["seated"]
                .flatten()
                .filter(prefilter_tiles(batch["seated"], bound))
            )
            yield [candidates.field(name) for name in ("row", *PLACEMENT_COLUMNS)]

    sketches = rows.selectExpr("row", "size", "size(entries) AS n_entries", "sketch")
    tile_rows = collect_list(struct(*sketches.columns, *PLACEMENT_COLUMNS)).alias(
        "seated"
    )
    rows_by_tile = (
        _group_by_tile(tiles.join(sketches, "row")).agg(tile_rows).select("seated")
    )
    return map_batches(
        rows_by_tile,
        prefilter_batches,
        ", ".join(["row BINARY", *(f"{n} BIGINT" for n in PLACEMENT_COLUMNS)]),
    )


def _multiply(rows: DataFrame, tiles: DataFrame, bound: Fraction) -> DataFrame:
    def multiply_tile(tile: pa.Table) -> pa.Table:
        return link_tile(tile, bound)

    tile_rows = tiles.join(
        rows.select("row", "size", "copies", "entries", *HOST_LIST_COLUMNS), "row"
    )
    earlier_hosts = {
        name: expr(f"filter({name}, seat -> seat < host)") for name in HOST_LIST_COLUMNS
    }
    by_tile = _group_by_tile(tile_rows.withColumns(earlier_hosts))
    return materialize(
        by_tile.applyInArrow(multiply_tile, "row BINARY, root BINARY, links BIGINT")
    )


def _group_by_tile(tiles: DataFrame) -> GroupedData:
    """Group rows by tile, spreading each host's tiles round-robin over partitions to avoid skew."""
    n_partitions = shuffle_partitions(tiles.sparkSession)
    partition_id = (
        f"int(pmod(hash(host) + high * (high + 1) DIV 2 + low, {n_partitions}))"
    )
    return (
        tiles.withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .withColumn("task", expr(partition_id))
        .repartitionById(n_partitions, "task")
        .groupBy("task", "host", "low", "high")
    )
