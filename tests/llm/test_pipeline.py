"""Tests that each pipeline stage is applied and clean documents pass. The secret is fake."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lotledger.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_multilingual_rows,
    generate_text,
    create_test_df,
)


def test_each_stage_filters_or_redacts_expected_rows(spark, library_ids):
    clean = [
        *generate_multilingual_rows(150),
        (None, generate_text(-1, 80), "ka"),
        (7, generate_text(-2, 80, "vo"), "vo"),
    ]
    secret_row = (200, f"{generate_text(-3, 300)} token=kakimona1", None)
    low_quality_row = (201, generate_text(-4, 80).replace(" ", "### "), "ka")
    duplicates = [
        clean[0],
        (202, clean[1][1], "vo"),
        (None, f"{clean[2][1]} el", "el"),
        clean[150],
    ]
    docs = create_test_df(
        spark, [*clean, secret_row, low_quality_row, *duplicates, *EDGE_CASE_ROWS]
    ).withColumn("n_chars", lit(0))
    *filters, (_, pack) = corpus_pipeline.STAGES

    stage_outputs = {}
    for name, stage in filters:
        columns = docs.columns
        docs = materialize(stage(spark, docs, ""))
        assert docs.columns == columns
        stage_outputs[name] = collect_row_counts(docs, "doc_id", "text")

    def count_id_text_pairs(*rows):
        return Counter(row[:2] for row in rows)

    assert stage_outputs["language_id"] >= count_id_text_pairs(
        *clean, secret_row, low_quality_row, *duplicates
    )
    assert all(text and text.strip() for _, text in stage_outputs["language_id"])
    assert stage_outputs["quality_rules"] == count_id_text_pairs(
        *clean, secret_row, *duplicates
    )
    assert stage_outputs["near_duplicates"] == count_id_text_pairs(*clean, secret_row)
    redacted = secret_row[1].replace("kakimona1", "[REDACTED]")
    assert stage_outputs["secret_scan"] == count_id_text_pairs(*clean, (200, redacted))
    assert collect_row_counts(docs.filter("doc_id = 200"), "lang", "n_chars") == {
        ("ka", len(redacted)): 1
    }
    assert collect_row_counts(
        pack(spark, docs, "").filter("start = 0"), "doc_id", "doc_tokens"
    ) == Counter(
        (doc_id, len(library_ids(text)) + 1)
        for doc_id, text in stage_outputs["secret_scan"]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_test_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_unlabelled_corpus_passes_through_with_undetermined_language(spark):
    docs = create_test_df(
        spark, [*((n, generate_text(n, 40)) for n in range(5)), (5, "12 34")]
    )
    result_df = corpus_pipeline.identify_language(spark, docs, "")
    assert collect_row_counts(result_df, "doc_id", "lang") == Counter(
        (n, "und") for n in range(5)
    )


@pytest.mark.parametrize(
    ("name", "blank_ones_stay", "n_long"),
    [
        ("language_id", False, 2),
        ("quality_rules", False, 2),
        ("near_duplicates", True, 1),
        ("secret_scan", True, 2),
        ("packing", True, 2),
    ],
)
def test_each_stage_handles_blank_and_very_long_texts(
    spark, name, blank_ones_stay, n_long
):
    long_row = (100, generate_text(-1, 600_000), "ka")
    docs = create_test_df(
        spark,
        [
            *generate_multilingual_rows(60),
            long_row,
            long_row,
            (101, None, "ka"),
            (102, "", None),
        ],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    actual_df = result_df.filter("start = 0") if name == "packing" else result_df
    expected = [*range(60), *[100] * n_long, *[101, 102] * blank_ones_stay]
    assert collect_row_counts(actual_df, "doc_id") == Counter(zip(expected))
