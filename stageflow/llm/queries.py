"""The corpus operators as jobs on a folder of tables: ``documents`` or ``embeddings``.

Each job applies one operator to its whole table and returns the columns that a report needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.llm import (
    license_scan,
    line_dedup,
    lm_scoring,
    mixing,
    multi_index,
    packing,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    token_packing,
)
from stageflow.llm.common import read_table


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    return mixed.select("row.doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    return packing.pack_documents(read_table(spark, folder, "documents")).drop("key")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures, probability and verdict of every document."""
    assessed = quality_rules.assess_quality(read_table(spark, folder, "documents"))
    return assessed.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "probability")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The numbers of every document's lines that occur earlier, up to one changed word in ten."""
    return line_dedup.line_report(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return multi_index.nearest_vectors(read_table(spark, folder, "embeddings"), query_every=50, neighbours=5)


def license_finds(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary_file or _vocabulary(), limit=2048)


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_tokens(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """The training sequence and place of every piece of every document's tokens, with the piece's checksum."""
    pieces = token_packing.pack_tokens(read_table(spark, folder, "documents"), vocabulary_file or _vocabulary(),
                                       end_token=2, length=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def secret_finds(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_text", 256).alias("base_sha256"),
                        F.col("span_text").alias("spans"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; one id in seven, by its checksum, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return lm_scoring.score_documents(read_table(spark, folder, "documents"), held_out)
