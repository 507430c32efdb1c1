"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import PIPELINE_STAGES, run
from ledgersift.llm.tables import SCHEMAS, read_table
from ledgersift.workspace import materialize
from tests.llm.made_up import documents, generate_text

FOOTER = "All rights reserved by the house"


def write_corpus(spark, warehouse_dir, rows, labels, benchmark_rows):
    corpus_df = documents(spark, rows).withColumns(
        {
            "lang": F.lit(None).cast("string"),
            "source": F.lit("one"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    corpus_df.write.parquet(f"{warehouse_dir}/documents.parquet")
    for name, table_rows in (("labels", labels), ("benchmark", benchmark_rows)):
        spark.createDataFrame(table_rows, SCHEMAS[name]).write.parquet(
            f"{warehouse_dir}/{name}.parquet"
        )
    return str(warehouse_dir)


@pytest.fixture(scope="module")
def stage_results(spark, tmp_path_factory):
    rows = [(i, f"{generate_text(i, 80)}\n{FOOTER}") for i in range(20)]
    rows += [(i, f"BUY{i}!! " * 60) for i in range(20, 30)] + [(30, None), (31, "")]
    rows += [
        (40, generate_text(5, 80) + " again"),
        (41, f"{generate_text(41, 50)} {generate_text(99, 30)}"),
        rows[6],
        (None, generate_text(42, 80)),
    ]
    labels = [(i, int(i < 20), 0) for i in range(28)]
    warehouse_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        rows,
        labels,
        [(1, generate_text(99, 30))],
    )
    results = [read_table(spark, warehouse_dir, "documents")]
    for _, stage in PIPELINE_STAGES:
        results.append(materialize(stage(spark, results[-1], warehouse_dir)))
    return results


def test_each_stage_removes_expected_documents(stage_results):
    clean_ids = [None, *range(20)]
    actual = [
        sorted((row.doc_id for row in df.collect()), key=str)
        for df in stage_results[1:]
    ]
    expected = [
        [*clean_ids, 6, 40, 41],
        [*clean_ids, 6, 40, 41],
        [*clean_ids, 41],
        clean_ids,
        clean_ids,
    ]
    assert actual == [sorted(doc_ids, key=str) for doc_ids in expected]


def test_preserves_schema_and_removes_boilerplate(stage_results):
    assert all(df.dtypes == stage_results[0].dtypes for df in stage_results[:-1])
    cleaned_rows = stage_results[-2].collect()
    assert [row.doc_id for row in cleaned_rows if FOOTER in row.text] == [0]
    assert all(
        row.n_chars == len(row.text) and row.doc == "own doc" for row in cleaned_rows
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [], [], [])).collect() == []
