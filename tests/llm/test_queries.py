"""Tests for the predefined queries on the sample corpus, checked against DuckDB SQL and the tokenizers library."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import duckdb_sql, queries
from starmart.llm.corpus import read_table
from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted_tuples
from tests.llm.texts import get_reference_token_ids


@pytest.fixture(scope="module")
def texts(spark, larger_folder):
    return dict(
        collect_sorted_tuples(
            read_table(spark, larger_folder, "documents"), "doc_id", "text"
        )
    )


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_components_match_reference_sql(spark, larger_folder):
    assert_matches_sql(
        queries.jaccard_components(spark, larger_folder),
        duckdb_sql.SHINGLE_COMPONENTS,
        larger_folder,
    )


def test_source_mix_matches_reference_sql_sizes_and_meets_targets(spark, larger_folder):
    usage_df = queries.source_mix(spark, larger_folder)
    assert_matches_sql(
        usage_df.select("doc_id", "size", "source_size"),
        duckdb_sql.SOURCE_SIZES,
        larger_folder,
    )
    source_totals = collect_sorted_tuples(
        usage_df.groupBy("source", "target").sum("taken")
    )
    assert all(abs(n_sampled - target) <= 0.5 for _, target, n_sampled in source_totals)


def test_unigram_scores_match_reference_sql(spark, larger_folder, texts):
    held_out_ids = [id_ for id_ in texts if zlib.crc32(str(id_).encode()) % 7 == 2]
    with connect_duckdb(larger_folder) as connection:
        connection.register("held_out", pa.table({"doc_id": held_out_ids}))
        expected = connection.sql(duckdb_sql.TRAINING_TOKEN_COUNTS).fetchall()
    scores_df = queries.language_model_scores(spark, larger_folder)
    assert collect_sorted_tuples(scores_df.filter("held_out"), "doc_id") == list(
        zip(held_out_ids)
    )
    assert np.array(
        collect_sorted_tuples(scores_df.drop("held_out", "score"))
    ) == pytest.approx(np.array(expected), rel=1e-9)
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.25
    )


def test_packed_segments_match_reference_token_ids_with_low_padding(
    spark, larger_folder, texts
):
    token_ids = dict(
        zip(
            texts,
            get_reference_token_ids(
                queries.PACKING_VOCABULARY, texts.values(), queries.PACKING_END_ID
            ),
        )
    )
    segments = queries.packed_pieces(spark, larger_folder).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert all(
        segment.ids_crc32
        == checksum(token_ids[segment.doc_id][segment.start :][: segment.length])
        for segment in segments
    )
    assert (
        sum(segment.length for segment in segments)
        == total_tokens
        > 0.99 * 1024 * len({segment.sequence_id for segment in segments})
    )


def test_token_files_match_reference_token_ids(spark, larger_folder, texts):
    token_ids = get_reference_token_ids(
        queries.FILE_VOCABULARY, texts.values(), queries.FILE_END_ID
    )
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(checksum, token_ids),
    )
    assert collect_sorted_tuples(
        queries.token_file_index(spark, larger_folder)
    ) == list(expected)
