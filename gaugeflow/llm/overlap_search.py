"""Similar sets within one block, by search over inverted lists.

For every set, all sets that share enough of its elements are found from the
lists of the sets that hold each element (T-occurrence search, DivideSkip):
the short lists are merged and counted, and only sets found often enough there
are looked up, by binary search, in the long ones. If many sets stay open, as
among near copies that just fail to link, the long lists are merged after all.
"""

from __future__ import annotations

import numpy as np

#: A list is long if merging its postings costs more than looking the found sets up in it.
_LONG = 10_000
#: Sets looked up at a time; most of the others are linked by then and need no check.
_CHECKED = 64
#: Postings that are merged in the time that one set takes to be looked up in one list.
_LOOKUP = 40


def least_overlap(size: int, percent: int) -> int:
    """Elements that a set must share with any set it links to."""
    return -(-percent * size // 100)


def _count(lists: list[np.ndarray], n_sets: int) -> tuple[np.ndarray, np.ndarray]:
    """The sets found in the lists, and in how many."""
    merged = np.concatenate(lists)
    if len(merged) < n_sets // 8:
        return np.unique(merged, return_counts=True)
    counts = np.bincount(merged, minlength=n_sets)
    found = np.flatnonzero(counts)
    return found, counts[found]


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the root of its group of linked sets.

    Two sets link when 100 times their intersection is at least ``percent``
    times their union. Sets that are already in one group aren't compared
    again, so a large group of near copies doesn't cost all its pairs.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    group = np.arange(len(sets))
    if not len(sets) or not sizes[-1]:
        return group
    _, elements = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_element = np.argsort(elements, kind="stable")
    postings = owner[by_element]
    begin = np.searchsorted(elements[by_element], np.arange(elements.max() + 2))
    seen = begin[:-1].copy()  # end of what each list holds of the smaller sets
    ends = np.cumsum(sizes)

    for q, size in enumerate(sizes.tolist()):
        mine = elements[ends[q] - size : ends[q]]
        start, stop = begin[mine], seen[mine].copy()
        seen[mine] += 1
        need = least_overlap(size, percent)
        full = stop > start
        if full.sum() < max(need, 1):
            continue
        start, stop = start[full], stop[full]
        by_length = np.argsort(stop - start, kind="stable")
        start, stop = start[by_length], stop[by_length]
        n_long = min(need - 1, int((stop - start > _LONG).sum()))
        short = len(start) - n_long
        lists = [postings[a:b] for a, b in zip(start, stop, strict=True)]
        found, counts = _count(lists[:short], len(sets))
        keep = (counts >= need - n_long) & (100 * sizes[found] >= percent * size)
        found, counts = found[keep], counts[keep]
        first = np.argsort(-counts, kind="stable")
        found, counts = found[first], counts[first]
        while len(found):
            checked = _CHECKED if n_long else len(found)
            near, shared = found[:checked], counts[:checked]
            for left, listed in zip(range(n_long, 0, -1), lists[short:]):
                on = shared + left >= need
                near, shared = near[on], shared[on]
                if not len(near):
                    break
                at = np.searchsorted(listed, near)
                shared = shared + ((at < len(listed)) & (listed[np.minimum(at, len(listed) - 1)] == near))
            linked = 100 * shared >= percent * (size + sizes[near] - shared)
            for other in np.unique(group[near[linked]]).tolist():
                group[group == other] = group[q]
            found, counts = found[checked:], counts[checked:]
            apart = group[found] != group[q]
            found, counts = found[apart], counts[apart]
            if n_long and _LOOKUP * n_long * len(found) > sum(map(len, lists[short:])):
                everywhere = np.zeros(len(sets), np.int64)
                everywhere[found] = counts
                more, times = _count(lists[short:], len(sets))
                everywhere[more] += times
                counts, n_long = everywhere[found], 0
    result = np.empty(len(sets), np.int64)
    result[order] = order[group]
    return result
