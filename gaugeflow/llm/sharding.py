"""Shuffling a corpus into shards that are too large for memory, in two passes.

The first pass scatters records by seeded hashes into shards and, within each
shard, into buckets that fit in a task's memory. The second pass shuffles every
bucket on its own (Fisher-Yates). Together that is a uniform shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Text bytes that one bucket should hold.
BUCKET_BYTES = 32 << 20
#: Buckets whose first slots are sent to every task; those of a larger corpus are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def shard_of(key: str, n_shards: int, seed: int = 0) -> Column:
    """The shard whose hash with the key is highest.

    It depends on key and shard count alone. A further shard wins some rows
    and moves no others.
    """
    scores = F.array(*(F.xxhash64(F.col(key), F.lit(seed), F.lit(s)) for s in range(n_shards)))
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def _free(name: str, taken: list[str]) -> str:
    """A column name that starts like ``name`` and is not taken, whatever its case."""
    while name.lower() in (t.lower() for t in taken):
        name += "_"
    return name


def _fisher_yates(key: tuple, table: pa.Table, seed: int, hashed: str) -> pa.Table:
    """Shuffle one bucket; sorting by hash first makes a rerun give the same order."""
    rng = np.random.Generator(np.random.PCG64([seed, *(int(k.as_py()) for k in key)]))
    order = np.argsort(table[hashed].to_numpy(), kind="stable")
    rng.shuffle(order)
    place = pa.array(np.arange(len(order)), pa.int64())
    return table.take(pa.array(order)).append_column("slot", place)


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text and 16), ``shard`` and ``slot`` to every record.

    ``slot`` counts from 0 within a shard in shuffled order. Records with one
    id, and those with a null id, share a shard but spread over its buckets.
    Columns of the added names are replaced. ``write_shards`` stores the result.
    """
    base = docs.drop("size", "shard", "slot").withColumn(
        "size", F.coalesce(F.octet_length(text_col).cast("long"), F.lit(0)) + 16
    )
    hashed, bucket, first_slot = (_free(name, base.columns) for name in ("_order", "_bucket", "_first"))
    placed = base.withColumn("shard", shard_of(id_col, n_shards, seed)).withColumn(
        hashed, F.xxhash64(F.lit(seed), *base.columns)
    )
    volume = placed.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, -(-volume // (n_shards * bucket_bytes)))
    placed = placed.withColumn(bucket, F.pmod(F.col(hashed), F.lit(per_shard)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema) + ", slot long"
    shuffled = placed.groupBy("shard", bucket).applyInArrow(
        lambda key, table: _fisher_yates(key, table, seed, hashed), schema
    )
    counts = placed.groupBy("shard", bucket).agg(F.count(F.lit(1)).alias("n"))
    before = W.partitionBy("shard").orderBy(bucket).rowsBetween(W.unboundedPreceding, -1)
    first = counts.select("shard", bucket, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(first_slot))
    if n_shards * per_shard <= MOST_BROADCAST:
        first = F.broadcast(first)
    return (
        shuffled.join(first, ["shard", bucket])
        .withColumn("slot", F.col("slot") + F.col(first_slot))
        .select(*base.columns, "shard", "slot")
    )


def write_shards(shuffled: DataFrame, path: str) -> DataFrame:
    """Write one folder per shard and read them back.

    The shuffled buckets are written where they are: each file holds whole
    buckets of one shard, sorted by slot.
    """
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return shuffled.sparkSession.read.schema(shuffled.schema).parquet(path)
