"""Corpus jobs over a folder of tables: each function takes (spark, tables_dir) and returns one DataFrame.

They run the operators of this package with production settings over whole
tables.  Where an operator returns large values (ids, texts, spans), the job
returns digests of them, which are cheap to store and to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.decontamination import find_benchmark_texts
from eventlake.llm.main_text import extract_main_text
from eventlake.llm.packing import pack_documents
from eventlake.llm.personal_data import PATTERN_KINDS, personal_data
from eventlake.llm.quality_classifier import score_documents
from eventlake.llm.quality_rules import COUNTS, judge_documents
from eventlake.llm.simhash import group_near_duplicates
from eventlake.llm.substring_dedup import remove_repeated_passages
from eventlake.llm.token_counts import count_tokens, vocabulary_path
from eventlake.llm.token_files import read_token_files, write_token_files
from eventlake.llm.token_ids import tokenizer_path
from eventlake.runtime import new_run_dir, read_table

PACKED_END_ID = 2
FILE_END_ID = 0


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens: every piece's place, and a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(), PACKED_END_ID)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def corpus_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document, to budget a training run before anything is tokenised."""
    return count_tokens(read_table(spark, tables_dir, "documents"), vocabulary_path())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the item and its coverage."""
    return find_benchmark_texts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def corpus_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur elsewhere: words and removed words per document, and a digest of the rest."""
    rest = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def corpus_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data: counts of the fixed patterns, their digest, and all spans."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = read_table(spark, tables_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    base = F.filter("found", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as compressed token files and read them back: every document's place, and a checksum of its ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path(), FILE_END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the quality of every document by fixed rules and against its language and source."""
    return judge_documents(read_table(spark, tables_dir, "documents")).select("doc_id", *COUNTS, "base_failed", "kept", "distance")


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for poor quality and abuse with a model trained on the corpus itself and a sample of its labels."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in three bits or fewer, directly or through others."""
    groups = group_near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page, with its length."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")
