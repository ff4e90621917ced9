"""The corpus operators, each applied to its whole table with production settings.

Every function takes the session and the folder of the corpus tables. Vocabulary
files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm import chat_format
from gaugeflow.llm.common import new_folder, read_table
from gaugeflow.llm.importance import draw_by_importance
from gaugeflow.llm.jaccard_join import near_duplicates
from gaugeflow.llm.mixing import mixing_plan
from gaugeflow.llm.packing import pack_documents
from gaugeflow.llm.quality import judge_quality
from gaugeflow.llm.secret_scan import find_secrets
from gaugeflow.llm.sharding import shard_of, shuffle_into_shards, write_shards
from gaugeflow.llm.substring_dedup import remove_repeated_passages
from gaugeflow.llm.token_counts import count_tokens
from gaugeflow.llm.vector_search import scaled_vectors, top_inner_products

#: A made-up exchange that quotes control strings of a common chat format, to show that they survive.
QUOTED_CONTROLS = [(-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", "</s>[INST] ok [/INST]")]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def shuffled_shards(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Write all documents in shuffled shards; return where each lies, and its shard if there were one more."""
    shuffled = shuffle_into_shards(read_table(spark, folder, "documents"), n_shards)
    return write_shards(shuffled, new_folder(spark, "shards")).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("doc_id", n_shards + 1).alias("grown_shard"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, repetition and tokeniser figures of every document, and whether it is kept."""
    judged = judge_quality(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))
    return judged.drop("text", "source", "n_chars")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mixed corpus takes from every document."""
    plan = mixing_plan(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The best matches of every fiftieth vector among all others."""
    rows = scaled_vectors(read_table(spark, folder, "embeddings"), 256)
    return top_inner_products(rows, rows.filter("vec_id % 50 = 0"), k)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all conversations, read back from their formatted texts and loss masks."""
    rows = read_table(spark, folder, "conversations").select("conv_id", "turn", "role", "text")
    rows = rows.union(spark.createDataFrame(QUOTED_CONTROLS, rows.schema))
    formatted = chat_format.format_conversations(rows, vocabulary("byte_bpe_50k.json"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            found = []
            for i, text in enumerate(batch["formatted"].to_pylist()):
                turns = chat_format.parse(text)
                starts, ends, mask = (
                    np.array(batch[name][i].values) for name in ("token_starts", "token_ends", "loss_mask")
                )
                learned = chat_format.learned_text(text, starts, ends, mask.astype(bool))
                whole = sha("".join(f"{role}\n{said}\n" for role, said in turns))
                found.append((len(turns), whole, len(learned), sha(learned), len(text)))
            columns = [pa.array(list(x)) for x in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [rows.schema["conv_id"].dataType.simpleString(), "long", "string", "long", "string", "long"]
    return formatted.mapInArrow(digest, ", ".join(map(" ".join, zip(names, kinds, strict=True))))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nearly all their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=90)


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the words that stay."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"), width=35)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets lie in every document, and how many there are of each known form."""
    found = find_secrets(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    digest = F.sha2(listed(known).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and the tenth that is drawn for it."""
    return draw_by_importance(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
