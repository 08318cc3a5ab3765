"""Predefined jobs that apply the operators to the `documents` and `labels` tables in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from starmart.llm.corpus import in_fold, read_table
from starmart.llm.jaccard import near_duplicate_groups
from starmart.llm.language_model import LanguageModel
from starmart.llm.mixing import SourceMixture, repeating_weights
from starmart.llm.packing import pack_documents
from starmart.llm.quality import assess_quality
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenizing import tokenizer_path
from starmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from starmart.storage.scratch import Scratch

SOURCE_WEIGHTS = repeating_weights(5, 2, 1)
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
FILE_VOCABULARY = "word_bpe_49k.json"
FILE_END_ID = 2
TOXICITY_THRESHOLD = 0.3


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), width=4, threshold=0.85
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_table(spark, sf_dir, "documents"),
        tokenizer_path(PACKING_VOCABULARY),
        PACKING_END_ID,
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) as ids_crc32",
        "example_tokens as doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mixture."""
    return SourceMixture(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS).usage()


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic text statistics, quality probability and `kept` flag."""
    return assess_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's likelihood under a hidden Markov model trained on six of seven folds."""
    return LanguageModel(
        read_table(spark, sf_dir, "documents"), held_out=in_fold("doc_id", 7, 2)
    ).scores()


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity model on three quarters of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold("doc_id", 4, 2))
    return fit_toxicity(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the threshold."""
    scored = score_toxicity(
        read_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        in_fold("doc_id", 4, 2).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token files, then read them back and return an index with checksums."""
    output_dir = Scratch(spark).folder()
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        output_dir,
        tokenizer_path(FILE_VOCABULARY),
        FILE_END_ID,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) as ids_crc32"
    )
