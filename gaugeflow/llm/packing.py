"""Packing documents into training sequences beside related documents.

Each task reads its documents in shards of bounded size and builds a BM25 index
over the token ids of each. A seed document opens a sequence; the room it leaves
is filled by the unused documents that the index ranks highest for it. Documents
are cut where a sequence ends, and the rest opens the next one, so only the last
sequence of a shard has padding.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.common import text_blocks

#: Split pattern that belongs to the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Strings that the vocabulary keeps whole, wherever they stand in a text.
ADDED_TOKENS = {"<|endoftext|>": 50256}
#: Tokens that one index holds at a time.
SHARD_TOKENS = 4_000_000
#: Terms of a seed document that are looked up: those with its highest BM25 weights.
QUERY_TERMS = 16
_K1, _B = 1.2, 0.75


@lru_cache(maxsize=4)
def _encoding(ranks: str) -> tiktoken.Encoding:
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=ADDED_TOKENS)


class _Index:
    """BM25 weights of the terms of a shard's documents, as one list of documents per term."""

    def __init__(self, docs: list[np.ndarray]):
        found = [np.unique(ids, return_counts=True) for ids in docs]
        sizes = np.array([len(terms) for terms, _ in found])
        self.ends = np.cumsum(sizes)
        self.terms = np.concatenate([terms for terms, _ in found])
        counts = np.concatenate([n for _, n in found]).astype(np.float32)
        owner = np.repeat(np.arange(len(docs)), sizes)
        lengths = np.array([len(ids) for ids in docs], np.float32)
        n_docs = np.bincount(self.terms)
        idf = np.log1p((len(docs) - n_docs + 0.5) / (n_docs + 0.5)) * (n_docs > 1)
        norm = _K1 * (1 - _B + _B * lengths / max(1.0, lengths.mean()))
        self.weights = idf[self.terms] * counts * (_K1 + 1) / (counts + norm[owner])
        order = np.argsort(self.terms, kind="stable")
        self.owners, self.impacts = owner[order], self.weights[order]
        self.begin = np.concatenate([[0], np.cumsum(n_docs)])
        self.sizes = sizes

    def neighbours(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a looked-up term with ``doc``, best first."""
        own = slice(self.ends[doc] - self.sizes[doc], self.ends[doc])
        weights = self.weights[own]
        best = np.argsort(-weights, kind="stable")[:QUERY_TERMS] if len(weights) > QUERY_TERMS else np.arange(len(weights))
        lists = [slice(self.begin[t], self.begin[t + 1]) for t in self.terms[own][best[weights[best] > 0]]]
        if not lists:
            return np.zeros(0, np.int64)
        owners = np.concatenate([self.owners[x] for x in lists])
        scores = np.bincount(owners, np.concatenate([self.impacts[x] for x in lists]), len(unused)) * unused
        hits = np.flatnonzero(scores > 0)
        return hits[np.argsort(-scores[hits], kind="stable")]


def _pack(docs: list[np.ndarray], names: list, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces as (document, start, length, sequence, offset).

    Copies of one document (equal names) aren't taken as neighbours of each other.
    """
    index = _Index(docs)
    unused = np.ones(len(docs), bool)
    at = 0

    def place(doc: int) -> Iterator[tuple[int, int, int, int, int]]:
        nonlocal at
        unused[doc] = False
        start, size = 0, len(docs[doc])
        while start < size:
            piece = min(size - start, length - at % length)
            yield doc, start, piece, at // length, at % length
            start, at = start + piece, at + piece

    for first in range(len(docs)):
        seed = first if unused[first] else None
        while seed is not None:
            if unused[seed]:
                yield from place(seed)
            opened, following = at // length, None
            if at % length:
                beside = {names[seed]}
                for near in index.neighbours(seed, unused).tolist():
                    if names[near] in beside:
                        continue
                    beside.add(names[near])
                    yield from place(near)
                    if at // length != opened:
                        following = near if at % length else None
                        break
            seed = following


def pack_documents(
    docs: DataFrame,
    ranks: str,
    length: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Cut and pack the token ids of every document into sequences of ``length`` ids.

    ``ranks`` is the path of a byte-level vocabulary (tiktoken ranks) that the
    executors can open. A document is the ids of its text, then ``end_id``; a null text is empty. Returns one row per piece:
    ``doc_id``, ``start`` (its ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Repeated rows are packed like any others.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
        keys, ids, held = [], [], 0
        encode, end = _encoding(ranks), np.array([end_id], np.uint32)
        for block in text_blocks(batches):
            keys.append(block["doc_id"])
            for text in block["text"].to_pylist():
                found = encode.encode_to_numpy(text, allowed_special="all") if text else end[:0]
                ids.append(np.concatenate([found, end]))
                held += len(ids[-1])
            if held >= shard_tokens:
                yield pa.concat_arrays(keys), ids
                keys, ids, held = [], [], 0
        if ids:
            yield pa.concat_arrays(keys), ids

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        for keys, ids in shards(batches):
            pieces = np.array(list(_pack(ids, keys.to_pylist(), length)), np.int64)
            for some in np.array_split(pieces, -(-len(pieces) // 10_000)):
                doc, start, size, sequence, offset = some.T
                cut = [ids[d][a : a + n].tobytes() for d, a, n in zip(doc.tolist(), start.tolist(), size.tolist(), strict=True)]
                total = np.array([len(ids[d]) for d in doc.tolist()], np.int64)
                columns = [keys.take(pa.array(doc)), start, size, pa.array(cut, pa.binary()), total, sequence + first, offset]
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(np.ascontiguousarray(x)) for x in columns], names=names
                )
            first += int(pieces[-1][3]) + 1

    return texts.mapInArrow(
        pack, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
