"""Secrets in texts: known forms, and strings that look random.

Known forms are found by pattern: values assigned to a name such as ``password``
or ``token`` (*assign*), access key ids (*access*) and long hexadecimal strings
(*hex*). A further long string is a secret (*random*) if it is unlikely to be an
ordinary one, such as a word, a path, a number or a name in code.

That is judged by a battery of tests, with the string's encoding inferred from
its characters:

* chi-squared against a uniform use of the alphabet: text repeats its letters more;
* runs of lower case, upper case and digits: random strings change more often;
* the share of letters that the alphabet allows, for hexadecimal strings;
* serial correlation: alphabets, counters and repeated patterns are set aside.

The first three give the chance that an ordinary string of that length looks so
random. A short string cannot reach a small one. Since a large corpus holds very
many strings, the limit comes from all of them together (Benjamini-Hochberg): of
the strings reported, about ``false_share`` are expected to be ordinary.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.llm.common import text_blocks

KINDS = ("assign", "access", "hex", "random")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
LEAST_RANDOM = 20

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
# Access keys, hexadecimal and random strings all lie within strings of this form.
_LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Alphabets by size, smallest first: the characters and the share of ordinary letters among them.
ENCODINGS = (
    ("0123456789abcdef", 0.32),
    ("0123456789ABCDEF", 0.32),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 1.0),
    ("0123456789abcdefghijklmnopqrstuvwxyz", 1.0),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1.0),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 1.0),
)
_SETS = [(frozenset(letters), {c: i for i, c in enumerate(letters)}, share) for letters, share in ENCODINGS]
#: Sums of the squared and cubed letter frequencies of ordinary text.
TEXT_SQUARES, TEXT_CUBES = 0.066, 0.0055
#: How often an ordinary string goes from one of lower case, upper case and digits to another.
TEXT_CHANGES = 0.25
#: Chance of a random string to be set aside for its serial correlation.
CORRELATED = 0.001
#: Steps per power of ten in which chances are counted over the corpus, and the smallest power told apart.
STEPS, DEEPEST = 10, 300


def _below(z: float) -> float:
    """Chance of a standard normal value under ``z``."""
    return max(math.erfc(-z / math.sqrt(2)) / 2, 10.0**-DEEPEST)


def chance_if_ordinary(word: str) -> float | None:
    """How likely an ordinary string looks as random as this one.

    None for what is no candidate: letters of one case or digits alone, and
    strings whose neighbouring characters are correlated.
    """
    plain = [c for c in word if c.isalnum()]
    classes = ["d" if c.isdigit() else "u" if c.isupper() else "l" for c in plain]
    if len(set(classes)) < 2:
        return None
    n = len(word)
    used = set(word)
    codes, share = next((codes, share) for letters, codes, share in _SETS if used <= letters)
    size = len(codes)

    values = np.array([codes[c] for c in word], float)
    if values.std() == 0:
        return None
    left, right = values[:-1] - values.mean(), values[1:] - values.mean()
    correlation = float((left * right).sum() / ((values - values.mean()) ** 2).sum())
    if 2 * _below(-abs(correlation + 1 / n) * math.sqrt(n)) < CORRELATED:
        return None

    # Chi-squared rises with the number of equal pairs, whose mean and variance in text are known.
    chi_squared = size / n * sum(m * m for m in Counter(word).values()) - n
    pairs = n * (n - 1) / 2
    spread = pairs * (TEXT_SQUARES - TEXT_SQUARES**2) + 2 * pairs * (n - 2) * (TEXT_CUBES - TEXT_SQUARES**2)
    expected = size / n * (2 * pairs * TEXT_SQUARES + n) - n
    uniform = _below((chi_squared - expected) / (2 * size / n * math.sqrt(spread)))

    steps = len(plain) - 1
    changes = sum(a != b for a, b in zip(classes, classes[1:]))
    # Half a step of continuity: the count is a whole number.
    runs = _below((steps * TEXT_CHANGES - changes + 0.5) / math.sqrt(steps * TEXT_CHANGES * (1 - TEXT_CHANGES)))
    alphabet = max(share ** (len(plain) - classes.count("d")), 10.0**-DEEPEST)

    # Fisher's combination of the three.
    half = -math.log(uniform) - math.log(runs) - math.log(alphabet)
    return max(math.exp(-half) * (1 + half + half * half / 2), 10.0**-DEEPEST)


def _step(chance: float) -> int:
    return int(-math.log10(chance) * STEPS)


def scan(text: str, names_used: bool = True) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Known secrets as (start, kind, end), and candidates as (start, step, end), in code points."""
    known, candidates = [], []
    if names_used:
        known = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    assigned, next_assigned = list(known), 0
    for m in _LONG.finditer(text):
        word, at = m.group(), m.start()
        inside = [(at + x.start(), 1, at + x.end()) for x in _ACCESS.finditer(word) if x.end() - x.start() >= 20]
        inside += [(at + x.start(), 2, at + x.end()) for x in _HEX.finditer(word)]
        known += inside
        while next_assigned < len(assigned) and assigned[next_assigned][2] <= at:
            next_assigned += 1
        if inside or (next_assigned < len(assigned) and assigned[next_assigned][0] < m.end()):
            continue
        chance = chance_if_ordinary(word)
        if chance is not None:
            candidates.append((at, _step(chance), m.end()))
    return known, candidates


def _scanned(batch: pa.RecordBatch, column: str) -> Iterator[tuple[list, list]]:
    for value in batch[column]:
        data = value.as_buffer()
        data = b"" if data is None else data.to_pybytes()
        lower = data.lower()
        yield scan(data.decode(), any(name in lower for name in NAMES))


def least_step(counts: dict[int, int], false_share: float) -> int:
    """The step from which on strings are reported, by the counts of all candidates."""
    total, seen, least = sum(counts.values()), 0, DEEPEST * STEPS + 1
    for step in sorted(counts, reverse=True):
        seen += counts[step]
        if total * 10 ** (-step / STEPS) <= false_share * seen:
            least = step
    return least


def find_secrets(docs: DataFrame, false_share: float = 0.01, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: kind, start and end of every secret in the text, in code points, end exclusive.

    They are in order of their start, then of :data:`KINDS`. Spans of different
    kinds may overlap, but *random* ones overlap no other. A null or empty text
    has none. A column named ``secrets`` is replaced. Texts are read twice: first
    for the counts that set the limit for random strings.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for block in text_blocks(batches, text_col):
            counts.update(step for _, found in _scanned(block, text_col) for _, step, _ in found)
        yield pa.RecordBatch.from_pydict(
            {"step": pa.array(list(counts), pa.int32()), "n": pa.array(list(counts.values()), pa.int64())}
        )

    steps = docs.select(text_col).mapInArrow(count, "step int, n long").groupBy("step").agg(F.sum("n").alias("n"))
    # At most one row per step, however large the corpus is.
    least = least_step({r.step: r.n for r in steps.collect()}, false_share)
    others = docs.drop("secrets")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for block in text_blocks(batches, text_col):
            rows = []
            for known, candidates in _scanned(block, text_col):
                found = sorted(known + [(start, 3, end) for start, step, end in candidates if step >= least])
                rows.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found])
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(rows, spans)], names=[*block.schema.names, "secrets"])

    span = T.StructType().add("kind", "string").add("start", "long").add("end", "long")
    return others.mapInArrow(mark, T.StructType([*others.schema, T.StructField("secrets", T.ArrayType(span))]))
