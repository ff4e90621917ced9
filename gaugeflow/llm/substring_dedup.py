"""Removal of passages that occur more than once in a corpus.

A window is ``width`` consecutive words of one document. Every word that lies
in a window whose words also occur in sequence somewhere else is removed.

First pass: each window is stood for by its *anchor*, the half-width word
sequence in it with the smallest hash. Equal windows have equal anchors at
equal places, so a window whose anchor occurs once in the corpus occurs once
itself. Neighbouring windows mostly share an anchor, which leaves about a
tenth of the positions to count; partitions count them in count-min sketches,
which are merged. Second pass: only windows whose anchor may be repeated are
grouped, by a 96-bit hash of their words, and counted exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.llm.common import text_blocks
from gaugeflow.llm.sketch import CELLS_LOG2, may_repeat, repeated_items
from gaugeflow.llm.words import BASES, hash_words, mix, split_words, whole_windows, window_hashes

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_WINDOWS = "high long, low int, row_key long, start int, known boolean"


def _anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the half-width sequences, and for each window the position of its smallest (leftmost of equals)."""
    half = max(1, width // 2)
    grams = window_hashes(hashes, half)
    span = width - half + 1
    place = np.arange(len(grams))
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        left, right = place[: len(place) - step], place[step:]
        place = np.where(grams[right] < grams[left], right, left)
        covered += step
    return grams, place


def _removed_words(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + width, n_words), -1)
    return np.cumsum(edges[:-1]) > 0


def _without(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the marked words and the white space that follows them."""
    begins = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    flips = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]])))
    kept, at = [], 0
    for first, after in zip(flips[::2], flips[1::2], strict=True):
        kept.append(text[at : begins[first]])
        at = begins[after]
    return b"".join([*kept, text[at:]])


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, text_col: str = "text", cells_log2: int = CELLS_LOG2
) -> DataFrame:
    """Cut every word covered by a window of ``width`` words that also starts elsewhere.

    Returns the rows and columns of ``docs`` with the text cut, plus ``n_words``
    (before) and ``n_removed``; columns of those names are replaced. Windows are
    judged on the input, so all places of a passage go, the first included.
    A null text stays null and has no words; repeated rows count as places of
    their own, so identical rows lose everything from ``width`` words on.
    """
    base = docs.drop("n_words", "n_removed")
    # The hash skips nulls, so where they are is hashed too.
    base = base.withColumn("_row_key", F.xxhash64(*base.columns, *(F.isnull(c) for c in base.columns)))
    texts = base.select(F.col(text_col).alias("text"), F.col("_row_key").alias("row_key"))

    def anchor_items(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for block in text_blocks(batches):
            offsets, words = split_words(block["text"])
            if len(words) >= width:
                grams, place = _anchors(hash_words(words), width)
                yield grams[np.unique(place[whole_windows(offsets, width)[: len(place)]])]

    sketch = repeated_items(texts.select("text"), anchor_items, cells_log2)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            offsets, words = split_words(block["text"])
            if len(words) < width:
                continue
            hashes = hash_words(words)
            grams, place = _anchors(hashes, width)
            starts = np.flatnonzero(whole_windows(offsets, width)[: len(place)] & may_repeat(grams, sketch.value)[place])
            high = window_hashes(hashes, width, BASES[0])[starts]
            low = window_hashes(hashes, width, BASES[1])[starts].astype(np.uint32)
            doc = np.searchsorted(offsets, starts, side="right") - 1
            keys = block["row_key"].to_numpy()[doc]
            # Of equal windows within a block, the first speaks for all; the others
            # are known to repeat and travel under a hash of their own place.
            order = np.lexsort((low, high))
            same = (high[order][1:] == high[order][:-1]) & (low[order][1:] == low[order][:-1])
            known, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
            later[order[1:][same]] = True
            known[order[:-1][same]] = True
            high = np.where(later, mix(keys.astype(np.uint64) + starts.astype(np.uint64)), high)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(high.view(np.int64)),
                    pa.array(low.view(np.int32)),
                    pa.array(keys),
                    pa.array((starts - offsets[doc]).astype(np.int32)),
                    pa.array(known | later),
                ],
                names=["high", "low", "row_key", "start", "known"],
            )

    repeated = (
        texts.mapInArrow(candidates, _WINDOWS)
        .withColumn("places", F.count("*").over(W.partitionBy("high", "low")))
        .filter("known or places > 1")
        .groupBy(F.col("row_key").alias("_row_key"))
        .agg(F.collect_set("start").alias("_starts"))  # equal rows have equal starts
    )
    joined = base.join(repeated, "_row_key", "left").drop("_row_key")
    added = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    schema = T.StructType([f for f in joined.schema if f.name != "_starts"] + added)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_col):
            texts_out, n_words, n_removed = [], [], []
            for text, starts in zip(block[text_col].to_pylist(), block["_starts"], strict=True):
                raw = (text or "").encode()
                n_words.append(len(raw.split()))
                n_removed.append(0)
                if starts.is_valid:
                    removed = _removed_words(starts.values.to_numpy(), width, n_words[-1])
                    n_removed[-1] = int(removed.sum())
                    text = _without(raw, removed).decode()
                texts_out.append(text)
            new = {text_col: pa.array(texts_out, block[text_col].type)}
            kept = [new.get(name, block[name]) for name in block.schema.names if name != "_starts"]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], names=schema.names
            )

    return joined.mapInArrow(cut, schema)
