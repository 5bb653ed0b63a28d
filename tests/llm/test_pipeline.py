"""Test the pipeline end to end on a synthetic corpus with one defect type per filter stage."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from starcast.llm import jobs
from starcast.llm.packing import read_sequences
from starcast.sources.tables import create_small_table
from starcast.sources.versions import read_published
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import row_counts

CLEAN = [(n, generate_text(n, 60 + n % 90)) for n in range(1000, 1100)]
DEFECTS = {
    "quality": [
        (n, generate_text(n, 60 + n % 90).replace(" ", "### "))
        for n in range(2000, 2040)
    ],
    "toxicity": [
        (n, f"{generate_text(n, 80)} You stupid moron.") for n in range(3000, 3020)
    ],
    "near_duplicates": [(4000, CLEAN[0][1]), (4001, f"{CLEAN[1][1]} Fin.")],
    "decontamination": [
        (5000, f"{generate_text(5000, 70)}\n{generate_text('item', 28)}")
    ],
}
CORPUS = [*CLEAN, *(row for rows in DEFECTS.values() for row in rows)]


def write_tables(spark, data_dir, rows, flipped_fold=None) -> str:
    """Write the input tables and return their directory, inverting the labels in `flipped_fold`."""
    docs = documents(spark, rows)
    is_flipped = jobs.held_out(flipped_fold) if flipped_fold else lit(False)
    label_exprs = {"quality": "doc_id DIV 1000 != 2", "toxic": "doc_id DIV 1000 = 3"}
    label_cols = [
        (F.expr(expr) != is_flipped).cast("int").alias(name)
        for name, expr in label_exprs.items()
    ]
    benchmark_df = create_small_table(
        spark, [(1, generate_text("item", 28))], "item_id BIGINT, text STRING"
    )
    tables = {
        "documents": docs,
        "labels": docs.select("doc_id", *label_cols),
        "benchmark": benchmark_df,
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, CORPUS), f"{tmp_path}/out"
    )
    remaining = CORPUS
    for stage, removed in DEFECTS.items():
        remaining = [row for row in remaining if row not in removed]
        assert row_counts(
            read_published(spark, f"{tmp_path}/out/{stage}")
        ) == row_counts(documents(spark, remaining))
    assert sorted(row.doc_id for row in packed_df.collect()) == [
        doc_id for doc_id, _ in CLEAN
    ]
    sequences = read_sequences(spark, f"{tmp_path}/out/sequences").collect()
    assert sum(len(row.ids) for row in sequences) == 4 * sum(
        row.length for row in packed_df.collect()
    )


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, CORPUS + EDGE_CASE_ROWS)
    docs = documents(spark, EDGE_CASE_ROWS)
    *filtered_dfs, packed_df = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    for filtered_df in filtered_dfs:
        assert filtered_df.dtypes == docs.dtypes
        assert (
            row_counts(docs.where("doc_id BETWEEN 102 AND 124"))
            <= row_counts(filtered_df)
            <= row_counts(docs)
        )
    assert packed_df.where("piece = 0").count() == len(EDGE_CASE_ROWS)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    ("score", "fold"),
    [
        (jobs.quality_scores, jobs.QUALITY_FOLD),
        (jobs.toxicity_scores, jobs.TOXICITY_FOLD),
    ],
)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, score, fold):
    baseline_dir = write_tables(spark, tmp_path / "honest", CORPUS)
    flipped_dir = write_tables(spark, tmp_path / "flipped", CORPUS, fold)
    assert row_counts(score(spark, baseline_dir)) == row_counts(
        score(spark, flipped_dir)
    )
