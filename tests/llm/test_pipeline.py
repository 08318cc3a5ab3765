"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from starmart.llm.corpus import read_table
from starmart.llm.queries import PACKING_VOCABULARY
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    get_reference_token_ids,
    generate_prose,
    create_dirty_documents,
    split_words,
)


def run_stages(spark, scratch, docs_df, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = scratch.keep(stage(spark, docs_df, folder))
        assert name == "packing" or docs_df.dtypes == input_dtypes
        results[name] = docs_df.collect()
    return results


def test_drops_bad_documents_at_expected_stage_and_keeps_clean_documents(
    spark, scratch, larger_folder
):
    clean_texts = {seed: generate_prose(seed, 300) for seed in range(60)}
    # Synthetic documents that should be rejected: symbol spam, insults, an exact duplicate and a near-duplicate.
    bad_texts = {
        100: clean_texts[0].replace(" ", "%%% "),
        101: generate_prose(70) + " stupid idiot moron loser scum trash clown",
        102: clean_texts[1],
        103: perturb_text(clean_texts[2], 3, 0),
    }
    docs_df = documents(spark, clean_texts | bad_texts, ["a", "b"] * 32)
    results = run_stages(spark, scratch, docs_df, larger_folder)

    ids_by_stage = {
        name: {row.doc_id for row in rows} for name, rows in results.items()
    }
    assert ids_by_stage["quality"] == {*clean_texts, 101, 102, 103}
    assert ids_by_stage["toxicity"] == {*clean_texts, 102, 103}
    assert ids_by_stage["near_duplicates"] == set(clean_texts)

    word_counts = Counter(
        row.source for row in results["mixing"] for _ in split_words(row.text)
    )
    assert word_counts == {"a": round(18_000 * 5 / 7), "b": round(18_000 * 2 / 7)}
    assert all(row.n_chars == len(row.text) for row in results["mixing"])
    token_ids = get_reference_token_ids(
        PACKING_VOCABULARY, [row.text for row in results["mixing"]], 0
    )
    assert sum(segment.length for segment in results["packing"]) == sum(
        map(len, token_ids)
    )


@pytest.mark.parametrize(
    "name, rows",
    [
        ("quality", 7),
        ("toxicity", 16),
        ("near_duplicates", 10),
        ("mixing", 8),
        ("packing", 16),
    ],
)
def test_each_stage_handles_edge_case_texts_and_dirty_rows(
    spark, sample_folder, name, rows
):
    edge_cases_df = documents(
        spark, dict(enumerate(EDGE_CASE_TEXTS, 10)), [None] * len(EDGE_CASE_TEXTS)
    )
    docs_df = create_dirty_documents(spark, generate_prose(0)).union(
        edge_cases_df.selectExpr("*", *["null"] * len(CONFLICTING_COLUMN_NAMES))
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, sample_folder)
    assert name == "packing" or result_df.columns == docs_df.columns
    assert (
        len(
            (
                result_df.filter("start = 0") if name == "packing" else result_df
            ).collect()
        )
        == rows
    )


def test_pipeline_handles_empty_corpus(spark, sample_folder, tmp_path):
    for table in ("documents", "labels"):
        read_table(spark, sample_folder, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
