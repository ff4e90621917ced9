"""Drawing documents whose words are spread like those of a target text.

Features are runs of up to ``longest`` words, hashed into buckets. A bucket's
gain says how much more common it is in the target than in the corpus. A
document's weight is its mean gain; seeded Gumbel noise added to it and a cut at
the highest sums draw documents without replacement, with odds by weight.

Each batch of texts interns its features in a hash table (:mod:`ngram_table`),
so a distinct feature is put into its bucket once. The counts of a batch are
those of the table's slots, and a document's gains are gathered through the slot
of each occurrence.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.llm.common import staged, text_blocks
from gaugeflow.llm.ngram_table import ByteStrings, intern

#: Text bytes whose features are interned together.
BATCH_BYTES = 1 << 20
#: ASCII letters in lower case, digits and all other characters stay; the rest of ASCII separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def _pieces(text: bytes, longest: int) -> Iterator[tuple[bytes, int]]:
    """The words of a text joined by spaces, in pieces of bounded size.

    A piece repeats the last words of the one before it, as many as the second value says.
    """
    clean = text.translate(_WORD_BYTES)
    start, tail = 0, []
    while start < len(clean):
        stop = clean.find(b" ", start + BATCH_BYTES)
        stop = len(clean) if stop < 0 else stop
        words = tail + clean[start:stop].split()
        if len(words) > len(tail):
            yield b" ".join(words), len(tail)
        tail, start = words[max(0, len(words) - longest + 1) :], stop


def _features(texts: list[bytes], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, ByteStrings]]:
    """Per batch: which text each word run belongs to, its slot, one run of each slot, and the runs."""
    batch, size = [], 0

    def interned():
        data = b" ".join(piece for _, piece, _ in batch)
        marks = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
        starts, ends = np.concatenate([[0], marks + 1]), np.concatenate([marks, [len(data)]])
        counts = np.array([piece.count(b" ") + 1 for _, piece, _ in batch])
        owner = np.repeat(np.arange(len(batch)), counts)
        # The words of a piece that the one before it has counted already.
        repeated = np.repeat(np.cumsum(counts) - counts + [n for *_, n in batch], counts)
        place = np.arange(len(starts))
        runs = []
        for n in range(1, min(longest, len(starts)) + 1):
            last = place[n - 1 :]
            whole = (owner[: len(last)] == owner[last]) & (last >= repeated[last])
            runs.append((place[: len(last)][whole], last[whole]))
        first, last = (np.concatenate(x) for x in zip(*runs, strict=True))
        strings = ByteStrings(data, starts[first], ends[last])
        slots, samples = intern(strings)
        return np.array([text for text, *_ in batch])[owner[first]], slots, samples, strings

    for i, text in enumerate(texts):
        for piece, repeated in _pieces(text, longest):
            batch.append((i, piece, repeated))
            size += len(piece)
            if size >= BATCH_BYTES:
                yield interned()
                batch, size = [], 0
    if batch:
        yield interned()


def _buckets(strings: ByteStrings, samples: np.ndarray, n_buckets: int) -> np.ndarray:
    """The bucket of each slot, by the CRC-32 of its bytes."""
    view = memoryview(strings.data)
    pairs = zip(strings.starts[samples].tolist(), strings.ends[samples].tolist())
    return np.fromiter((zlib.crc32(view[a:b]) % n_buckets for a, b in pairs), np.int64, len(samples))


def _texts(block: pa.RecordBatch, column: str) -> list[bytes]:
    return [b"" if v is None else v for v in block[column].cast(pa.large_binary()).to_pylist()]


def bucket_counts(docs: DataFrame, n_buckets: int, longest: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for block in text_blocks(batches, text_col):
            for _, slots, samples, strings in _features(_texts(block, text_col), longest):
                per_slot = np.bincount(slots, minlength=len(samples))
                total += np.bincount(_buckets(strings, samples, n_buckets), per_slot, n_buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(n_buckets, np.int64)
    for row in counts.collect():  # at most a row per bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus."""
    n = len(corpus)
    in_corpus, in_target = int(corpus.sum()) + n, int(target.sum()) + n
    ratios = ((int(t) + 1) * in_corpus / ((int(s) + 1) * in_target) for s, t in zip(corpus, target, strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _noise(seed: int, key: object) -> int:
    """Thousandths of a Gumbel value that depends on the seed and the document's id alone."""
    h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def importance_scores(
    docs: DataFrame,
    target: DataFrame,
    n_buckets: int = 10_000,
    longest: int = 1,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, n_words, n_features, weight, score`` of every document.

    A null text has no words and the weight 0. Rows with equal ids get equal noise.
    """
    gains = bucket_gains(bucket_counts(docs, n_buckets, longest, text_col), bucket_counts(target, n_buckets, longest, text_col))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_col):
            texts = _texts(block, text_col)
            features, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for owners, slots, samples, strings in _features(texts, longest):
                features += np.bincount(owners, minlength=len(texts))
                np.add.at(total, owners, gains[_buckets(strings, samples, n_buckets)][slots])
            weight = total // np.maximum(features, 1)
            # A text of w words has w + (w - 1) + ... runs, down to the longest that fit.
            words = features if longest == 1 else np.array([len(t.translate(_WORD_BYTES).split()) for t in texts], np.int64)
            noise = np.array([_noise(seed, key) for key in block[id_col].to_pylist()], np.int64)
            columns = [block[id_col], *map(pa.array, (words, features, weight, weight + noise))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [id_col, "n_words", "n_features", "weight", "score"]
    fields = [docs.schema[id_col], *(T.StructField(name, T.LongType()) for name in names[1:])]
    return docs.select(id_col, text_col).mapInArrow(score, T.StructType(fields))


def draw_by_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    n_buckets: int = 10_000,
    longest: int = 1,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scores of every document, and ``rank`` (from 1) of those that are drawn, else null.

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are
    drawn, rounded down: those with the highest scores, ties to the smaller id.
    Join the ranked ids to the documents for their texts.
    """
    scored = importance_scores(docs, target, n_buckets, longest, seed, id_col, text_col)
    return rank_highest(staged(scored, "importance"), percent, least_words, id_col)


def rank_highest(scored: DataFrame, percent: int, least_words: int, id_col: str = "doc_id") -> DataFrame:
    """Add ``rank`` to a table of scores, without a sort of the whole table in one place."""
    fit = F.col("n_words") >= least_words
    # Scores are whole numbers in a range of some ten thousand, so this table and its window stay small.
    levels = scored.where(fit).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = W.orderBy(F.desc("score")).rowsBetween(W.unboundedPreceding, -1)
    levels = levels.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"))
    wanted = scored.where(fit).count() * percent // 100
    among_equals = F.row_number().over(W.partitionBy("score").orderBy(id_col))
    drawn = (
        scored.where(fit)
        .join(F.broadcast(levels.where(F.col("above") < wanted)), "score")
        .withColumn("rank", (F.col("above") + among_equals).cast("long"))
        .withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
        .select(*scored.columns, "rank")
    )
    last = levels.where(F.col("above") < wanted).agg(F.min("score")).first()[0]
    rest = scored if last is None else scored.where(~fit | (F.col("score") < last))
    return drawn.unionByName(rest.withColumn("rank", F.lit(None).cast("long")))
