"""Plain, slow versions of the corpus operators, used as the truth in tests."""

from __future__ import annotations

import re
from collections import defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    found = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(text)]
    if len(found) <= width:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)}


def components(rows: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, int]:
    sets = {i: shingle_set(t, width) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                shared = len(x & y)
                if 100 * shared >= percent * (len(x) + len(y) - shared):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return {i: find(i) for i in ids}


def without_repeats(rows: list[tuple[int, str | None]], width: int) -> dict[int, list[str]]:
    places = defaultdict(int)
    texts = [(i, words(t)) for i, t in rows]
    for _, ws in texts:
        for k in range(len(ws) - width + 1):
            places[tuple(ws[k : k + width])] += 1
    kept = {}
    for i, ws in texts:
        gone = set()
        for k in range(len(ws) - width + 1):
            if places[tuple(ws[k : k + width])] > 1:
                gone.update(range(k, k + width))
        kept[i] = [w for k, w in enumerate(ws) if k not in gone]
    return kept
