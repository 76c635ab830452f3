"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.decontamination import find_benchmark_texts
from eventlake.llm.packing import pack_documents
from eventlake.llm.personal_data import masked
from eventlake.llm.quality_rules import judge_documents
from eventlake.llm.queries import PACKED_END_ID
from eventlake.llm.simhash import group_near_duplicates
from eventlake.llm.token_ids import tokenizer_path
from eventlake.runtime import cut_lineage, new_run_dir, read_table


# Key under which the filters judge documents: ids may be null or repeated with other texts.
ROW = "_row"


def _with_rows(docs: DataFrame) -> DataFrame:
    """Documents with a key that only rows of the same id, text, language and source share."""
    return docs.withColumn(ROW, F.struct("doc_id", F.xxhash64("text", "lang", "source").alias("content")))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select(ROW), ROW, "left_anti")


def reject_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, such as null and empty texts."""
    docs = _with_rows(docs)
    return _without(docs, judge_documents(docs, key=ROW).where(~F.col("kept"))).drop(ROW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id (null first), of each group of near duplicates; repeated rows are one group."""
    docs = _with_rows(docs)
    rows = group_near_duplicates(docs, key=ROW).groupBy(ROW).agg(F.min("component_id").alias("first"), F.count("*").alias("times"))
    several = cut_lineage(spark, rows.where((F.col(ROW) != F.col("first")) | (F.col("times") > 1)), "near-duplicate-rows")
    repeated = docs.join(several.where(F.col(ROW) == F.col("first")).select(ROW), ROW, "left_semi")
    return _without(docs, several).union(repeated.dropDuplicates([ROW])).drop(ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark text."""
    docs = _with_rows(docs)
    return _without(docs, find_benchmark_texts(docs, read_table(spark, tables_dir, "benchmark"), key=ROW)).drop(ROW)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return docs.withColumn("text", masked(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_path(), PACKED_END_ID)


STAGES = [
    ("quality rules", reject_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one made."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
