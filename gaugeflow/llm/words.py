"""Words of many documents at once, and hashes of word windows.

A word is a run of characters other than the space and the control characters
U+0009 to U+000D. All functions work on a block of documents whose words lie
one after another in one array, with ``offsets`` marking where each begins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Odd multipliers of the two rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_MASK = (1 << 64) - 1


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Offsets per document and the words of all documents; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return before[lists.offsets.to_numpy()], words.filter(real)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    return hashes[coded.indices.to_numpy()] if len(hashes) else hashes


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is uniform."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int, base: int = BASES[0]) -> np.ndarray:
    """Hash of the ``width`` values that start at each position, by doubling the length."""
    total, done = np.zeros(len(hashes), np.uint64), 0
    block, length = hashes, 1
    for bit in range(width.bit_length()):
        if width >> bit & 1:
            n = max(0, min(len(total), len(block) - done))
            total = total[:n] * np.uint64(pow(base, length, 1 << 64)) + block[done : done + n]
            done += length
        n = max(0, len(block) - length)
        block = block[:n] * np.uint64(pow(base, length, 1 << 64)) + block[length:]
        length *= 2
    return mix(total)


def whole_windows(offsets: np.ndarray, width: int) -> np.ndarray:
    """Marks the positions whose window of ``width`` words ends within its document."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.arange(len(ends)) + width <= ends
