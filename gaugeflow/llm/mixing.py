"""Mixing sources to target weights by repeating or thinning their documents.

Everything here is a DataFrame expression: words are counted and summed per
source, the sums give each source a repetition rate, and a seeded hash decides
each document's last, partial copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Sources whose rates are sent to every task; with more of them, rates are joined by a shuffle.
MOST_BROADCAST = 100_000


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most_repeats: float = 2.0
) -> DataFrame:
    """Words to take from each source; ``sizes`` has ``source`` and ``source_size``.

    The weights go to the sources in code-point order, null last, again and
    again. All sources together get ``share`` times their size. None gets more
    than ``most_repeats`` times its own size; what it can't use goes to the
    others by weight. Sources that fill up first are those with the least size
    for their weight, so one running sum over the sources (not the documents)
    in that order finds how many fill up.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    by_room = W.orderBy("room", "place")
    before = by_room.rowsBetween(W.unboundedPreceding, -1)
    everyone = W.partitionBy()
    return (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod("place", F.lit(len(weights))) + 1))
        .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everyone) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("per_weight", F.when(F.col("room") * F.col("open") > F.col("left"), F.col("left") / F.col("open")))
        .withColumn("per_weight", F.max("per_weight").over(everyone))
        .withColumn("target", F.least("most", F.coalesce(F.col("per_weight") * F.col("weight"), F.col("most"))))
        .select("source", "source_size", "target")
    )


def mixing_plan(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    A document's size is its number of words; a null text has none. Its source's
    rate is target over size: the document is taken floor(rate) times, and once
    more if the seeded hash of its id falls below the fraction. The same input
    and seed always give the same mix, and rows with one id share their fate.
    A null source is a source of its own. Columns of the added names are replaced.
    """
    base = docs.drop("size", "source_size", "target", "copies")
    sized = base.withColumn("size", F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0)))
    sizes = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_repeats)
    spark = docs.sparkSession
    first = targets.limit(MOST_BROADCAST + 1).collect()
    if len(first) <= MOST_BROADCAST:
        targets = F.broadcast(spark.createDataFrame(first, targets.schema))
    rates = targets.select(F.col("source").alias("_source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    chance = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (
        sized.join(rates, F.col(source_col).eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("copies", (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int"))
    )


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document as often as ``mixing_plan`` says, in the columns of ``docs``."""
    plan = mixing_plan(docs, **settings)
    return plan.withColumn("copies", F.explode(F.expr("array_repeat(0, copies)"))).select(*docs.columns)
