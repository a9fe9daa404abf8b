from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    table,
)
from tests.support.comparing import collect_sorted_rows
from trastienda.llm.corpus import materialize_steps
from trastienda.sources import files

BENCHMARK_ITEM = generate_text(50, 25)
FILTER_STAGES = corpus_pipeline.STAGES[:-1]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    rows = [(i, int(i < 200)) for i in range(100, 202)]
    table(spark, rows, doc_id="int64", quality="int32").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    items = table(spark, [(0, BENCHMARK_ITEM)], item_id="int64", text="string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    banner = generate_text(60, 30)
    rows = [(i, f"{banner}\n{generate_text(i, 80)}") for i in range(100, 200)]
    rows += [
        (i, generate_text(i, 40).replace(" ", "### ")) for i in (200, 201, 202)
    ] + [(203, "short")]
    # Document 204 is a near-duplicate of document 100 only after the banner is removed.
    rows += [
        (204, replace_random_words(generate_text(100, 80), 1, 1)),
        (205, f"{generate_text(205, 40)} {BENCHMARK_ITEM}"),
    ]
    docs = table(spark, rows, doc_id="int64", text="string").withColumns(
        {
            "lang": F.lit("en"),
            "source": F.lit("web"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")

    actual = corpus_pipeline.run(spark, data_dir)
    clean_docs = documents(spark, [(i, generate_text(i, 80)) for i in range(100, 200)])
    expected = corpus_pipeline.packing(spark, clean_docs, data_dir)
    columns = ("doc_id", "doc_tokens")
    assert set(collect_sorted_rows(actual, *columns)) == set(
        collect_sorted_rows(expected, *columns)
    )
    deduplicated = corpus_pipeline.line_dedup(spark, docs, data_dir)
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_sorted_rows(deduplicated, "text", "n_chars")
    )


@pytest.mark.parametrize(
    "name, lost",
    [
        ("quality_rules", [0, 1, 2, 3, 10, 11, 15]),
        ("line_dedup", []),
        ("near_duplicates", [5, 6, 12, 14]),
        ("decontamination", []),
    ],
)
def test_stages_filter_edge_case_rows_and_preserve_columns(
    spark, odd_docs, data_dir, name, lost
):
    result = dict(FILTER_STAGES)[name](spark, odd_docs, data_dir)
    assert result.dtypes == odd_docs.dtypes
    rows = result.collect()
    expected = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in lost]
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert {value for row in rows for value in row[3:]} == {"extra"}


def test_deletes_intermediate_table_after_next_write_and_keeps_input(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/input")
    input_paths, exists_by_step = [], []

    def step(df):
        input_paths.append(df.inputFiles()[0])
        exists_by_step.append([files.exists(spark, path) for path in input_paths])
        return df.selectExpr("id + 1 AS id")

    result = materialize_steps(spark.read.parquet(f"{tmp_path}/input"), [step] * 4)
    assert exists_by_step[-1] == [True, False, False, True]
    assert [files.exists(spark, path) for path in input_paths] == [
        True,
        False,
        False,
        False,
    ]
    assert collect_sorted_rows(result) == collect_sorted_rows(spark.range(4, 9))


def test_empty_corpus(spark, no_docs, data_dir):
    no_docs.write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
