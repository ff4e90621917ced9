"""Exact inner-product search over an impact-ordered index.

Each block of vectors gets an index: its components, quantised and dealt into
posting segments by descending size. A batch of queries reads the segments in
that order and adds up scores. What is still unread, or lost to quantising, is
bounded; reading stops once that bound proves for each query which few rows can
be among its best ``k``. Those rows are then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Rows of an index block, and queries that meet it in one task.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 2_048
#: Quantised values between zero and the largest component, and posting segments they are dealt into.
LEVELS = 32
SEGMENTS = 4
#: Queries that read the segments together.
BATCH = 64


class ImpactIndex:
    """Posting segments over the rows of a matrix of whole numbers."""

    def __init__(self, rows: np.ndarray, levels: int = LEVELS, segments: int = SEGMENTS):
        self.rows = rows.astype(np.float64)  # exact for scores below 2**53
        impact = np.abs(self.rows)
        step = max(1.0, np.ceil(impact.max(initial=0) / levels))
        quantised = np.round(self.rows / step) * step
        edges = np.unique(np.quantile(impact, np.linspace(0, 1, segments + 1)[:-1])) if rows.size else np.zeros(1)
        self.segments = []
        above = np.inf
        for edge in edges[::-1]:
            inside = (impact >= edge) & (impact < above)
            # Per unit of a query's component, a score is off by what is unread or by half a step.
            off = max(step / 2, edge if edge > edges[0] else 0)
            self.segments.append((np.where(inside, quantised, 0), off))
            above = edge

    def top(self, queries: np.ndarray, k: int, own: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query, the rows that may be among its ``k`` best, ties included, and their exact scores.

        ``own`` marks the rows (second axis) that are no candidates of a query (first axis).
        """
        queries = queries.astype(np.float64)
        scores = np.where(own, -np.inf, 0.0)
        last = max(0, scores.shape[1] - k)
        for values, off in self.segments:
            scores += queries @ values.T
            open_ = off * np.abs(queries).sum(axis=1, keepdims=True)
            kth = np.partition(scores, last, axis=1)[:, last, None]
            near = (scores + open_ >= kth - open_) & ~own
            if near.sum(axis=1).max() <= max(4 * k, scores.shape[1] // 50):
                break
        found = [np.flatnonzero(x) for x in near]
        return [(rows, (self.rows[rows] @ query).astype(np.int64)) for rows, query in zip(found, queries, strict=True)]


def _padded(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width), np.int64)
    for i, x in enumerate(vectors):
        rows[i, : len(x.values)] = x.values.to_numpy()
    return rows


def _search(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    best: list[tuple] = []
    if len(rows) and len(queries):
        longest = max(len(x.values) for t in (rows, queries) for x in t["vector"])
        ids = np.array(rows["vec_id"].to_pylist())
        index = ImpactIndex(_padded(rows["vector"], longest))
        names, vectors = np.array(queries["vec_id"].to_pylist()), _padded(queries["vector"], longest)
        for at in range(0, len(names), BATCH):
            some = names[at : at + BATCH]
            found = index.top(vectors[at : at + BATCH], k, some[:, None] == ids)
            for name, (near, scores) in zip(some.tolist(), found, strict=True):
                first = np.lexsort((ids[near], -scores))[:k]
                best += [(name, ids[near[i]], scores[i]) for i in first]
    kind = rows.schema.field("vec_id").type
    columns = list(zip(*best, strict=True)) or [(), (), ()]
    return pa.table(
        {name: pa.array(list(x), t) for name, x, t in zip(("query_id", "vec_id", "score"), columns, (kind, kind, pa.int64()), strict=True)}
    )


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows for each query, best first, ties to the smaller id.

    Both tables have ``vec_id`` and ``vector`` (whole numbers); other columns
    are ignored. A row with the query's own id is no candidate. Where lengths
    differ, missing components count as 0. Rows with a null id or vector take
    no part. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    an id that is repeated in a table is searched, and found, as often.

    Blocks of rows meet blocks of queries, so a task's memory is bounded at any
    size of either; each task returns at most ``k`` rows per query.
    """
    rows = rows.select("vec_id", "vector").dropna()
    queries = queries.select("vec_id", "vector").dropna()
    n_rows, n_queries = (max(1, -(-t.count() // most)) for t, most in ((rows, BLOCK_ROWS), (queries, BLOCK_QUERIES)))

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )

    kind = rows.schema["vec_id"].dataType.simpleString()
    found = (
        dealt(rows, "row_block", n_rows, "query_block", n_queries)
        .groupBy("row_block", "query_block")
        .cogroup(dealt(queries, "query_block", n_queries, "row_block", n_rows).groupBy("row_block", "query_block"))
        .applyInArrow(lambda a, b: _search(a, b, k), f"query_id {kind}, vec_id {kind}, score long")
    )
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def scaled_vectors(table: DataFrame, scale: int, vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * component) of each vector.

    Vectors that are null or hold a null or a non-finite component are left out.
    """
    part = F.col(vector_col)
    finite = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(part, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return table.filter(part.isNotNull() & finite).select("vec_id", whole.alias("vector"))
