"""Count-min sketch of item hashes, built per partition and merged.

The sketch answers one question: may this item occur twice or more? Counts
stop at two, items never look rarer than they are, and a merged sketch keeps
one bit per cell. Its size is fixed by ``cells_log2``, so it can be broadcast
at any input size (32 MB by default); more items only make more of them look
repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

CELLS_LOG2 = 28
_SEGMENT_LOG2 = 20
_FLUSH = 1 << 21
_PARTIAL = "segment int, cells binary"


def _cells(hashes: np.ndarray, cells_log2: int) -> np.ndarray:
    """The cell of each hash in both rows of the sketch, shape (2, n)."""
    row = np.uint64(cells_log2 - 1)
    keep = np.uint64((1 << (cells_log2 - 1)) - 1)
    return np.stack([hashes & keep, (hashes >> np.uint64(32) & keep) + (np.uint64(1) << row)])


def _partial_rows(parts: list[np.ndarray]) -> pa.RecordBatch:
    """Sorted cells by segment; a cell is listed twice at most."""
    cells = np.sort(np.concatenate(parts))
    if len(cells) > 2:
        cells = np.concatenate([cells[:2], cells[2:][cells[2:] != cells[:-2]]])
    segments = cells >> np.uint32(_SEGMENT_LOG2)
    names, starts = np.unique(segments, return_index=True)
    inside = cells & np.uint32((1 << _SEGMENT_LOG2) - 1)
    chunks = [x.tobytes() for x in np.split(inside, starts[1:])] if len(names) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(names.astype(np.int32)), pa.array(chunks, pa.binary())], names=["segment", "cells"]
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, raw in zip(batch["segment"].to_pylist(), batch["cells"].to_pylist(), strict=True):
            total = counts.setdefault(segment, np.zeros(1 << _SEGMENT_LOG2, np.uint8))
            cells = np.frombuffer(raw, np.uint32)
            again = cells[1:] == cells[:-1]
            total[cells] = np.minimum(total[cells] + 1, 2)
            total[cells[1:][again]] = 2
    for segment, total in counts.items():
        bits = np.packbits(total > 1, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array([segment], pa.int32()), pa.array([bits], pa.binary())], names=["segment", "bits"]
        )


def repeated_items(
    df: DataFrame,
    items: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    cells_log2: int = CELLS_LOG2,
) -> Broadcast:
    """Sketch the hashes that ``items`` yields for each partition of ``df``.

    Returns the bits of the cells counted twice or more, for ``may_repeat``.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        for hashes in items(batches):
            parts.append(_cells(hashes, cells_log2).ravel().astype(np.uint32))
            if sum(map(len, parts)) > _FLUSH:
                yield _partial_rows(parts)
                parts = []
        if parts:
            yield _partial_rows(parts)

    merged = df.mapInArrow(partial, _PARTIAL).repartition("segment").mapInArrow(_merge, "segment int, bits binary")
    bits = np.zeros(1 << (cells_log2 - 3), np.uint8)
    size = 1 << (_SEGMENT_LOG2 - 3)
    for segment, raw in merged.collect():
        bits[segment * size : (segment + 1) * size] = np.frombuffer(raw, np.uint8)
    return df.sparkSession.sparkContext.broadcast(bits)


def may_repeat(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """False only for items that occur once."""
    cells_log2 = int(len(bits)).bit_length() + 2
    found = np.ones(len(hashes), bool)
    for cells in _cells(hashes, cells_log2):
        found &= (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found
