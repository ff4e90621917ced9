"""Document quality from the way a public tokeniser cuts the text.

Running prose in a language the vocabulary knows has few pieces per word, hardly
any byte-fallback pieces and a broad spread of pieces. Encoded data, symbol noise
and repeated filler don't. Base rules on length and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.common import text_blocks
from gaugeflow.llm.words import hash_words, split_words, whole_windows, window_hashes

_FIGURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_pieces long, chars_per_piece double, byte_share double, piece_entropy double"
)


@dataclass(frozen=True)
class Band:
    """What a kept document's figures must lie in; entropy is in bits per piece.

    ``least_entropy`` holds for long texts. A short text has too few pieces to
    reach it, and needs less (``_least_entropy``).
    """

    least_chars_per_piece: float
    most_pieces_per_word: float = 3.6
    most_byte_share: float = 0.02
    least_entropy: float = 5.5


#: Bands by language code for a 32,000-piece vocabulary, set so that about one in
#: 300 texts labelled as good falls outside.
BANDS = {"en": Band(2.02), "de": Band(2.08), "es": Band(1.80), "fr": Band(1.75)}
#: For texts in any other language, or in none, that are written in Latin or Cyrillic
#: letters. It leaves room for long words and for many accents, so it asks for more entropy.
ANY_LATIN = Band(1.1, 4.2, 0.05, 6.3)
#: For other scripts, which the vocabulary cuts into single letters or bytes.
OTHER = Band(0.5, 12.0, 0.5, 4.0)
#: All but the letters and marks of other scripts.
_NOT_OTHER_SCRIPT = r"[^\p{L}\p{M}]+|[\p{IsLatin}\p{IsCyrillic}]+"


def _least_entropy(band: Band) -> Column:
    """The entropy that a text with so many pieces must have.

    No text has more than the logarithm of its number of pieces. Running prose
    has over 74% of that while it is short, and gains more slowly from about
    190 pieces on, as its common words return.
    """
    most = F.log2(F.greatest("n_pieces", F.lit(1)))
    return F.least(F.lit(band.least_entropy), 0.74 * most, 3.9 + 0.224 * most)


@lru_cache(maxsize=4)
def _vocabulary(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.vocab_size())])


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeat_words(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Words per document that lie in a three-word window found twice or more in it."""
    windows = np.flatnonzero(whole_windows(offsets, 3))
    doc = np.searchsorted(offsets, windows, side="right") - 1
    keys = window_hashes(hash_words(words), 3)[windows] + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = windows[counts[which] > 1]
    covered = np.zeros(len(words), bool)
    for step in range(3):
        covered[again + step] = True
    return _sums(covered, offsets)


def _repeat_lines(text: str | None) -> int:
    lines = [x for x in (text or "").encode().split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def _piece_figures(words: pa.Array, offsets: np.ndarray, vocabulary: str) -> tuple[np.ndarray, ...]:
    """Pieces, byte pieces and entropy of the pieces per document; each distinct word is cut once."""
    model, is_byte = _vocabulary(vocabulary)
    coded = words.dictionary_encode()
    pieces = model.encode(coded.dictionary.to_pylist())
    lengths = np.array([len(x) for x in pieces], np.int64)
    flat = np.fromiter((i for x in pieces for i in x), np.int64, lengths.sum())
    begins = np.concatenate([[0], np.cumsum(lengths)])
    word = coded.indices.to_numpy()
    entropy = np.zeros(len(offsets) - 1)
    n_pieces, n_bytes = np.zeros((2, len(offsets) - 1), np.int64)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if a == b:
            continue
        sizes = lengths[word[a:b]]
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids = flat[np.repeat(begins[word[a:b]], sizes) + inside]
        share = np.bincount(ids)
        share = share[share > 0] / len(ids)
        n_pieces[i], n_bytes[i] = len(ids), is_byte[ids].sum()
        entropy[i] = -(share * np.log2(share)).sum()
    return n_pieces, n_bytes, entropy


def piece_figures(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Add the word, repetition and piece figures of every whole text.

    ``vocabulary`` is the path of a sentencepiece model with byte fallback that
    the executors can open. Null and blank texts have figures of 0. Columns of
    the same names are replaced.
    """
    names = [part.split()[0] for part in _FIGURES.split(", ")]
    base = docs.drop(*names)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema), _FIGURES])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_col):
            texts = block[text_col]
            offsets, words = split_words(texts)
            chars = _sums(pc.utf8_length(words).to_numpy(), offsets)
            n_pieces, n_bytes, entropy = _piece_figures(words, offsets, vocabulary)
            some = np.maximum(n_pieces, 1)
            figures = [
                np.diff(offsets),
                chars,
                pc.fill_null(pc.count_substring_regex(texts, "[#*$%&|<>]"), 0).cast(pa.int64()),
                [_repeat_lines(x) for x in texts.to_pylist()],
                _repeat_words(words, offsets),
                n_pieces,
                chars / some,
                n_bytes / some,
                entropy,
            ]
            yield pa.RecordBatch.from_arrays(
                [*block.columns, *(x if isinstance(x, pa.Array) else pa.array(x) for x in figures)],
                names=[*block.schema.names, *names],
            )

    return base.mapInArrow(measure, schema)


def judge_quality(
    docs: DataFrame,
    vocabulary: str,
    bands: dict[str, Band] | None = None,
    latin: Band = ANY_LATIN,
    other: Band = OTHER,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add the figures, ``base_failed`` and ``kept`` to every document.

    The base rules fail texts under 50 words and texts with over half of their
    words in repeated three-word windows. Others are kept if all their piece
    figures lie in the band of their language. Where the language is null or has
    no band, the script decides: ``other`` if more than half of the characters
    are letters of neither Latin nor Cyrillic script, else ``latin``.
    """
    inside = lambda b: (
        (F.col("chars_per_piece") >= b.least_chars_per_piece)
        & (F.col("n_pieces") <= b.most_pieces_per_word * F.col("n_words"))
        & (F.col("byte_share") <= b.most_byte_share)
        & (F.col("piece_entropy") >= _least_entropy(b))
    )
    foreign = F.length(F.regexp_replace(text_col, _NOT_OTHER_SCRIPT, ""))
    verdict = F.when(2 * foreign > F.col("word_chars"), inside(other)).otherwise(inside(latin))
    for lang, band in (BANDS if bands is None else bands).items():
        verdict = F.when(F.col(lang_col) == lang, inside(band)).otherwise(verdict)
    return (
        piece_figures(docs, vocabulary, text_col)
        .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
        .withColumn("kept", ~F.col("base_failed") & verdict)
    )
