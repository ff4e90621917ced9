"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept. ``run`` writes every
stage's result below the shared checkpoint folder, so a lost executor or a
later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import read_table, staged
from gaugeflow.llm.jaccard_join import near_duplicates
from gaugeflow.llm.mixing import mix_sources
from gaugeflow.llm.packing import pack_documents
from gaugeflow.llm.quality import judge_quality
from gaugeflow.llm.queries import vocabulary
from gaugeflow.llm.substring_dedup import remove_repeated_passages


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or their language's tokeniser bands."""
    return judge_quality(docs, vocabulary("piece_bpe_32k.model")).filter("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near duplicates, keep one row: that with the smallest id, and any other id before a null one.

    Rows are told apart by all their columns, so rows that share an id are
    judged by their own texts. Of wholly equal rows, one stays.
    """
    # The hash skips nulls, so where they are is hashed too.
    content = F.xxhash64(*docs.columns, *(F.isnull(c) for c in docs.columns))
    rows = docs.withColumn("_row", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", content.alias("content")))
    others = near_duplicates(rows, id_col="_row").filter("doc_id <> component_id").select(F.col("doc_id").alias("_row"))
    # Equal rows collapse within each task first, so many copies of one row don't meet in a single task.
    return rows.dropDuplicates(["_row"]).join(others.distinct(), "_row", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that occur more than once; documents stay, if empty."""
    cut = remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin the sources to their target weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences beside related ones."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
