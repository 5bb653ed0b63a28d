"""Test consistent-hash sharding: load balance, clockwise probing and row movement on resharding."""

import zlib
from bisect import bisect_left
from collections import Counter, deque

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from starcast.llm import jobs
from starcast.llm.ranking import content_hash
from starcast.llm.sharding import assign_shards, build_ring, write_shards
from starcast.sources.versions import read_published
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import row_counts, executed_plan


def assert_balanced(assignments: list, n_shards: int) -> None:
    sizes = Counter(row.shard for row in assignments)
    assert (
        max(sizes[s] for s in range(n_shards)) - min(sizes[s] for s in range(n_shards))
        <= 1
    )
    shard_slots = sorted((row.shard, row.slot) for row in assignments)
    assert shard_slots == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]


def test_sharding_assigns_unique_slots_and_preserves_columns(shuffling, rows):
    docs = documents(shuffling, rows)
    assignments = assign_shards(docs, 4).collect()
    assert_balanced(assignments, 4)
    assert Counter(row[:-3] for row in assignments) == row_counts(docs.drop("shard"))


@pytest.mark.parametrize("other", ["id", "0", "map('a', array(id % 2))"])
def test_hot_key_does_not_skew_shards_or_partitions(spark, other):
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, id) AS doc_id", f"{other} AS other"
    )
    assigned_df = assign_shards(skewed_df, 16)
    assert_balanced(assigned_df.collect(), 16)
    assert (
        max(row_counts(assigned_df.select(spark_partition_id())).values())
        < 1.2 * 3000 / 8
    )

    def count_normalized_rows(df):
        return row_counts(df.withColumn("other", col("other").cast("string")))

    assert count_normalized_rows(
        assigned_df.select("doc_id", "other")
    ) == count_normalized_rows(skewed_df)
    assert count_normalized_rows(assigned_df) == count_normalized_rows(
        assign_shards(skewed_df.repartition(5), 16)
    )


@pytest.mark.parametrize(
    ("slack", "capacities"), [(0, [101] * 3 + [100] * 2), (0.1, [111] * 5)]
)
def test_assignments_match_row_by_row_ring_simulation(spark, slack, capacities):
    keys_df = spark.range(503 + bool(slack)).selectExpr(
        "if(id < 90, id % 2, id) AS doc_id"
    )
    ring = build_ring(5, 3)
    loads = Counter()
    expected = Counter()
    entries = []
    for doc_id, position, row_hash in keys_df.select(
        "*", xxhash64("*"), content_hash(keys_df)
    ).collect():
        start_index = next(
            (i for i, node in enumerate(ring) if node.position >= position), 0
        )
        entries.append((ring[start_index].replica, start_index, row_hash, doc_id))
    pending = deque(
        (doc_id, start_index, 0) for _, start_index, _, doc_id in sorted(entries)
    )
    while pending:
        doc_id, start_index, hops = pending.popleft()
        shard = ring[(start_index + hops) % len(ring)].shard
        if loads[shard] < capacities[shard]:
            loads[shard] += 1
            expected[doc_id, shard, hops] += 1
        else:
            pending.append((doc_id, start_index, hops + 1))
    assert (
        row_counts(assign_shards(keys_df, 5, replicas=3, slack=slack).drop("slot"))
        == expected
    )


def test_sharding_shuffles_once_and_writes_consecutive_slots(
    spark, corpus_data, tmp_path
):
    assigned_df = assign_shards(jobs.read_documents(spark, corpus_data), 16)
    plan = executed_plan(assigned_df.sortWithinPartitions("shard", "slot"))
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1
    write_shards(assigned_df, str(tmp_path))
    for file in tmp_path.glob("v*/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[0] + len(slots)))


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_shards(assign_shards(documents(spark, []), 4), str(tmp_path)).isEmpty()
    assert not list(tmp_path.glob("v*/shard=*"))


def test_probing_skips_only_full_shards(spark):
    keys_df = spark.range(2000).select(
        col("id").alias("doc_id"), xxhash64("id").alias("position")
    )
    assignments = assign_shards(keys_df, 8, replicas=8, slack=0.1).collect()
    ring = build_ring(8, 8)
    sizes = Counter(row.shard for row in assignments)
    assert max(sizes.values()) == 275
    for row in assignments:
        start_index = bisect_left(ring, (row.position,))
        *skipped_shards, final_shard = (
            ring[(start_index + hop) % len(ring)].shard for hop in range(row.hops + 1)
        )
        assert final_shard == row.shard
        assert all(sizes[shard] == 275 for shard in skipped_shards)


def test_adding_shard_reassigns_few_rows(spark):
    keys_df = spark.range(20_000).toDF("doc_id")
    before_df, after_df = (
        assign_shards(keys_df, n_shards).select("doc_id", "shard")
        for n_shards in (16, 17)
    )
    assert 1 / 17 - 0.001 < before_df.exceptAll(after_df).count() / 20_000 < 2 / 17


def test_stored_job_output_contains_all_documents(spark, corpus_data, tmp_path):
    stored = write_shards(
        jobs.shard_documents(spark, corpus_data), str(tmp_path)
    ).collect()
    assert_balanced(stored, 16)
    assert len(list(tmp_path.glob("v*/shard=*"))) == 16
    assert len({row.doc_id for row in stored}) == len(stored) == 1000
    assert {(row.law, row.grown_shard) for row in stored} == {("rows", None)}


def test_job_writes_texts_and_returns_matching_manifest(shuffling, tmp_path):
    documents(shuffling, EDGE_CASE_ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    manifest = jobs.shard_documents(
        shuffling, str(tmp_path), f"{tmp_path}/out"
    ).collect()
    stored = read_published(shuffling, f"{tmp_path}/out/shards").collect()
    assert Counter((row.doc_id, row.text) for row in stored) == Counter(EDGE_CASE_ROWS)
    assert_balanced(stored, 16)
    texts = [(row.text or "").encode() for row in stored]
    assert Counter(
        (r.doc_id, r.shard, r.slot, r.size, r.text_crc32) for r in manifest
    ) == Counter(
        (r.doc_id, r.shard, r.slot, len(t) + 1, zlib.crc32(t))
        for r, t in zip(stored, texts)
    )
