"""Convert raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet, so losing an
executor only recomputes part of one stage. All stages except the last preserve the input columns.
Every stage accepts texts of any length and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starmart.llm import queries
from starmart.llm.corpus import read_table
from starmart.llm.jaccard import drop_near_duplicates
from starmart.llm.mixing import SourceMixture
from starmart.llm.packing import pack_documents
from starmart.llm.quality import drop_low_quality
from starmart.llm.tokenizing import tokenizer_path
from starmart.llm.toxicity import drop_toxic
from starmart.session import build_session
from starmart.storage.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with likely low-quality, null or empty text. Duplicates and nulls in other columns pass through."""
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by the model trained on the labelled documents in `sf_dir`.

    Null text is scored as an empty string. Duplicates and nulls in other columns pass through.
    """
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles).

    Texts without words never match and are retained. Rows with a null id are dropped, and output ids are unique.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears up to three times, with its sampled words.

    A null source is treated as a separate source. Rows with no words or a null id are dropped,
    and rows with the same id are counted once.
    """
    return (
        SourceMixture(docs, queries.SOURCE_WEIGHTS)
        .documents()
        .withColumn("n_chars", length("text").cast("long"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack them into sequences. Null text yields only the end token."""
    segments_df = pack_documents(
        docs, tokenizer_path(queries.PACKING_VOCABULARY), queries.PACKING_END_ID
    )
    return segments_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) as ids_crc32",
        "example_tokens as doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final output is retained in scratch storage."""
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch_dir:
        for stage in intermediate_stages:
            docs = scratch_dir.keep(stage(spark, docs, sf_dir))
        return Scratch(spark).keep(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "folder", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder).write.parquet(arguments.output)
