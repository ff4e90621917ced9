"""Near-duplicate documents by Jaccard similarity of their word shingles.

The result is exact: every link between documents counts. Work narrows in steps.

1. A linked document has few shingles that its partner lacks. Documents with
   more shingles that occur nowhere else (a merged count-min sketch can tell)
   have no partner and leave the search.
2. Equal sets are searched as one.
3. Sets that can link share one of their rarest shingles. Sets joined by such
   shingles form small families.
4. Each family is searched over inverted lists (``overlap_search``). A large
   family is dealt out in blocks, and each pair of blocks is searched apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gaugeflow.llm.common import staged, text_blocks
from gaugeflow.llm.components import connected_components
from gaugeflow.llm.overlap_search import least_overlap, link_sets
from gaugeflow.llm.sketch import CELLS_LOG2, may_repeat, repeated_items
from gaugeflow.llm.words import hash_words, split_words, window_hashes

#: Sets of a large family that are searched together, and sets of small families that share a search.
FAMILY_BLOCK = 2000
BUNDLE = 500


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    offsets, words = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words)
    shingles = window_hashes(hashes, width)
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if end - begin >= width:
            yield np.unique(shingles[begin : end - width + 1])
        elif end > begin:
            yield window_hashes(hashes[begin:end], end - begin)
        else:
            yield hashes[:0]


def _search(table: pa.Table, percent: int) -> pa.Table:
    ids = table["set_id"].to_pylist()
    root = link_sets([x.values.to_numpy() for x in table["shingles"]], percent)
    linked = np.flatnonzero(root != np.arange(len(root))).tolist()
    return pa.table(
        {"u": pa.array([ids[i] for i in linked], pa.binary()), "v": pa.array([ids[root[i]] for i in linked], pa.binary())}
    )


def _key() -> Column:
    """Half the length of a set's id, for the rows that are shuffled once per shingle."""
    return F.xxhash64("set_id").alias("key")


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root``: the ``_key`` of sets that share one of their rarest shingles.

    Sets whose short keys collide count as one here. That only widens what is
    shared and how many shingles are rare, so no family is torn apart.
    """
    rows = sets.select(_key(), F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("n_sets")).filter("n_sets > 1")
    mine = W.partitionBy("key")
    rare = (
        rows.join(shared, "shingle")
        .withColumn("n_shared", F.count("*").over(mine))
        .filter(F.expr(f"100 * n_shared >= {percent} * n_shingles"))
        .withColumn("place", F.row_number().over(mine.orderBy("n_sets", "shingle")))
        .filter(F.expr(f"place <= n_shared - ceil({percent} * n_shingles / 100) + 1"))
        .select("key", "shingle")
    )
    rare = staged(rare, "rare-shingles")
    least = rare.groupBy("shingle").agg(F.min("key").alias("v"))
    edges = rare.join(least, "shingle").select(F.col("key").alias("u"), "v").distinct()
    return connected_components(edges)


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    cells_log2: int = CELLS_LOG2,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Letters A to Z count in lower case. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by
    links) and ``component_size`` (rows). A text shorter than ``width`` words
    is one shingle; a null or blank text has none and stands alone. Null ids
    never name a component unless all its ids are null.
    """

    def sampled(shingles: np.ndarray) -> np.ndarray:
        share = min(1.0, 2 * (100 - percent) / 100)
        return shingles[shingles <= np.uint64(share * (2**64 - 2048))]

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for block in text_blocks(batches):
            yield np.concatenate([sampled(s) for s in _shingle_sets(block["text"], width)])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketch = repeated_items(texts.select("text"), items, cells_log2)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            names, sizes, kept = [], [], []
            for found in _shingle_sets(block["text"], width):
                part = sampled(found)
                alone = len(part) - may_repeat(part, sketch.value).sum()
                names.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                sizes.append(len(found))
                linkable = len(found) and alone <= len(found) - least_overlap(len(found), percent)
                kept.append(found.view(np.int64) if linkable else None)
            columns = pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(kept, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], *columns],
                names=["doc_id", "n_shingles", "set_id", "shingles"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = staged(
        texts.mapInArrow(sets, f"doc_id {id_type}, n_shingles long, set_id binary, shingles array<long>"), "shingle-sets"
    )
    distinct = found.filter("shingles is not null").select("set_id", "shingles").dropDuplicates(["set_id"])
    family = _families(distinct, percent)

    members = family.union(family.select("root", "root").distinct())
    sizes = members.groupBy("root").agg(F.count("*").alias("n"))
    n_members = max(1, family.count())
    dealt = (
        members.join(sizes, "root")
        .withColumn("blocks", F.ceil(F.col("n") / FAMILY_BLOCK))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.col("node").alias("key"),
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(-(-n_members // BUNDLE))).cast("string"))
            .otherwise(F.concat_ws("/", F.hex("root"), F.least("block", "other"), F.greatest("block", "other")))
            .alias("task"),
        )
    )
    keys = found.filter("set_id is not null").select("set_id", _key()).distinct()
    links = (
        dealt.join(keys, "key")
        .join(distinct, "set_id")
        .select("task", "set_id", "shingles")
        .groupBy("task")
        .applyInArrow(lambda table: _search(table, percent), "u binary, v binary")
    )
    linked = connected_components(links)

    grouped = (
        found.select("doc_id", "n_shingles", "set_id")
        .join(linked, F.col("set_id") == F.col("node"), "left")
        .withColumn("set_id", F.coalesce("root", "set_id"))
        .drop("node", "root")
    )
    names = grouped.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return grouped.join(names, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )
