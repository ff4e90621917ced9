"""A hash table in NumPy arrays that numbers the distinct byte strings of a batch.

Keys are 64-bit hashes, kept in open addressing with linear probing. Strings
with one hash are told apart by their bytes, so no two of them ever share a slot.
"""

from __future__ import annotations

import numpy as np
import xxhash

_CHUNK = 8


class ByteStrings:
    """Strings that lie in one buffer, each from ``starts`` to ``ends``."""

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.ends = data, starts, ends
        padded = np.frombuffer(data + bytes(_CHUNK), np.uint8)
        #: The eight bytes from every position on, as one number.
        self._chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        view, digest = memoryview(self.data), xxhash.xxh64_intdigest
        pairs = zip(self.starts.tolist(), self.ends.tolist())
        return np.fromiter((digest(view[a:b]) for a, b in pairs), np.uint64, len(self))

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the strings numbered ``left`` have the same bytes as those numbered ``right``."""
        a, b = self.starts[left], self.starts[right]
        sizes = self.ends[left] - a
        same = sizes == self.ends[right] - b
        open_ = np.flatnonzero(same & (a != b))
        done = 0
        while len(open_):
            rest = np.minimum(sizes[open_] - done, _CHUNK)
            shift = ((_CHUNK - rest) * 8).astype(np.uint64)
            differ = (self._chunks[a[open_] + done] ^ self._chunks[b[open_] + done]) << shift != 0
            same[open_[differ]] = False
            done += _CHUNK
            open_ = open_[~differ]
            open_ = open_[sizes[open_] > done]
        return same


def intern(strings: ByteStrings, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct strings.

    Returns the number of every string's slot, and for each slot one string in it.
    """
    if hashes is None:
        hashes = strings.hashes()
    capacity = 1 << max(4, (2 * len(strings)).bit_length())
    owner = np.full(capacity, -1, np.int64)
    at = (hashes & np.uint64(capacity - 1)).astype(np.int64)
    waiting = np.arange(len(strings))
    while len(waiting):
        places = at[waiting]
        free = owner[places] < 0
        # Of several strings that claim a free place, one gets it; the others then meet it there.
        owner[places[free]] = waiting[free]
        holder = owner[places]
        mine = hashes[holder] == hashes[waiting]
        mine[mine] = strings.equal(waiting[mine], holder[mine])
        waiting = waiting[~mine]
        at[waiting] = (at[waiting] + 1) & (capacity - 1)
    taken = np.flatnonzero(owner >= 0)
    numbers = np.empty(capacity, np.int64)
    numbers[taken] = np.arange(len(taken))
    return numbers[at], owner[taken]
