"""Test token encoding, counting and storage, using the tokenizers library as the reference."""

import io
import json
import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from starcast.llm import jobs, vocabulary
from starcast.llm.pfor import (
    DOCUMENT_DTYPE,
    TokenFile,
    TokenFileBuilder,
    decode_blocks,
    encode_blocks,
)
from starcast.llm.token_counts import count_tokens
from starcast.llm.token_files import read_token_files, write_token_files
from starcast.llm.tokenizer import Encoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    read_text_rows,
)
from tests.support import row_counts

FRAGMENTS = [*" \n\t'.,(<|>=09aZéİΣß漢ᄀ̸ᅡ́ ​\x1c\x85", "'s", "'LL", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
    "".join
)


@pytest.fixture(
    scope="module", params=[jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER, "unfamiliar"]
)
def encoder_and_library(request) -> tuple[Encoder, Tokenizer]:
    name = jobs.BYTE_TOKENIZER if request.param == "unfamiliar" else request.param
    config = json.loads(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    if request.param == "unfamiliar":
        config["pre_tokenizer"]["add_prefix_space"] = True
    return Encoder(json.dumps(config)), Tokenizer.from_str(json.dumps(config))


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encoder_matches_reference_tokenizer(encoder_and_library, texts):
    encoder, reference = encoder_and_library
    ids, offsets = encoder.encode(pa.array(texts), 2)
    expected = [
        reference.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_block_uses_percentile_bit_width_and_stores_outliers_as_exceptions():
    ids = (1000 + np.arange(128) % 8).astype(np.uint32)
    ids[[5, 77]] = 50_000, 2**32 - 1
    blocks = encode_blocks(ids, 90)
    assert (blocks.minima.tolist(), blocks.widths.tolist()) == ([1000], [3])
    assert (blocks.planes.nbytes, blocks.places.tolist()) == (48, [5, 77])
    assert decode_blocks(blocks).tolist() == ids.tolist()


@settings(deadline=None)
@given(
    lengths=st.lists(st.integers(0, 400), min_size=1, max_size=5),
    bits=st.integers(0, 32),
    percentile=st.sampled_from([0.1, 50, 90, 100]),
)
def test_token_file_round_trips_each_document(lengths, bits, percentile):
    rng = np.random.default_rng(bits)
    token_arrays = [
        np.uint32(rng.integers(2**bits, size=n) >> rng.integers(9, size=n))
        for n in lengths
    ]
    builder = TokenFileBuilder(percentile)
    buffer = io.BytesIO()
    for ids in token_arrays:
        builder.add(np.array([(1, True, len(ids))], DOCUMENT_DTYPE), ids)
    builder.write(buffer)
    token_file = TokenFile(buffer)
    for ids, start, end in zip(
        token_arrays, token_file.offsets, token_file.offsets[1:]
    ):
        assert token_file.ids(start, end).tolist() == ids.tolist()


def test_invalid_token_file_raises():
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile(io.BytesIO(bytes(100)))


def test_token_files_contain_all_rows_in_doc_id_order(spark, rows, tmp_path):
    tokenizer_path = get_tokenizer_path(jobs.WORD_TOKENIZER)
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        tokenizer_path,
        end_id=2,
        ids_per_file=3000,
    )
    stored = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = reference_token_ids(jobs.WORD_TOKENIZER, [text for _, text in rows])
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored
    )
    assert actual == Counter(
        (doc_id, *ids, 2) for (doc_id, _), ids in zip(rows, expected)
    )
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in stored]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]


def test_reader_ignores_orphaned_files_from_failed_attempts(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS[:8])
    write_token_files(
        docs, str(tmp_path), get_tokenizer_path(jobs.BYTE_TOKENIZER), end_id=2
    )
    committed_file = next(tmp_path.glob("v*/*.pfor"))
    committed_file.with_name("abandoned.pfor").write_bytes(committed_file.read_bytes())
    assert read_token_files(spark, str(tmp_path)).count() == 8


def test_token_files_support_relative_paths(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS[:8])
    output_dir = os.path.relpath(tmp_path / "my tokens")
    write_token_files(
        docs, output_dir, get_tokenizer_path(jobs.BYTE_TOKENIZER), end_id=2
    )
    assert read_token_files(spark, output_dir).count() == 8
    assert list(tmp_path.glob("my tokens/v*/*.pfor"))


@pytest.mark.parametrize("head_terms", [0, 50, 100_000])
def test_token_counts_match_reference_regardless_of_head_terms(
    shuffling, rows, head_terms
):
    docs = documents(shuffling, rows)
    tokenizer_path = get_tokenizer_path(jobs.WORD_TOKENIZER)
    expected = reference_token_ids(jobs.WORD_TOKENIZER, [text for _, text in rows])
    assert row_counts(
        count_tokens(docs, tokenizer_path, head_terms=head_terms)
    ) == Counter(
        (i, len((text or "").encode()), len(ids))
        for (i, text), ids in zip(rows, expected)
    )


def test_token_counting_spreads_duplicate_rows_across_partitions(spark):
    docs = spark.range(65_432).selectExpr("7 AS doc_id", "'two words' AS text")
    counts_df = count_tokens(docs, get_tokenizer_path(jobs.WORD_TOKENIZER))
    results = counts_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:3] for row in results) == {(7, 9, 2): 65_432}
    assert len({row.task for row in results}) > 2


def test_frequent_long_term_is_not_shuffled(spark, monkeypatch):
    shuffled_terms = Counter()
    original_map_chunks = vocabulary.map_chunks

    def spy_map_chunks(*args):
        df = original_map_chunks(*args)
        shuffled_terms.update(row.term for row in df.collect() if "frequency" in row)
        return df

    monkeypatch.setattr(vocabulary, "map_chunks", spy_map_chunks)
    rows = [
        (n, generate_text(n, 5) + (n % 3 == 0) * f" {'z' * 200}") for n in range(900)
    ]
    counts_df = count_tokens(
        documents(spark, rows), get_tokenizer_path(jobs.WORD_TOKENIZER), head_terms=9
    )
    expected = reference_token_ids(jobs.WORD_TOKENIZER, [text for _, text in rows])
    assert [row.n_tokens for row in sorted(counts_df.collect())] == list(
        map(len, expected)
    )
    assert 0 < max(shuffled_terms.values()) < 150


def test_jobs_match_reference_tokenizer(spark, corpus_data):
    doc_ids, texts = zip(*sorted(read_text_rows(corpus_data)))
    encoded = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(jobs.WORD_TOKENIZER, texts)
    ]
    starts = accumulate(map(len, encoded), initial=0)
    assert row_counts(jobs.build_token_blocks(spark, corpus_data)) == Counter(
        zip(doc_ids, starts, map(len, encoded), map(zlib.crc32, encoded))
    )
    assert row_counts(jobs.count_document_tokens(spark, corpus_data)) == Counter(
        (doc_id, len(text.encode()), len(ids) - 1, len(ids) - 1 > 2048)
        for doc_id, text, ids in zip(doc_ids, texts, encoded)
    )
