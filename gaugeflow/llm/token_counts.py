"""Token counts by greedy longest match, without building the tokens.

A vocabulary trie with failure links reads each word once, character by
character. Where no piece goes on, the link leads to the longest match of what
is left, and the number of pieces that end on the way is stored with it.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from gaugeflow.llm.common import text_blocks
from gaugeflow.llm.words import split_words

#: Marks the start of a word in a sentencepiece vocabulary.
WORD_START = "▁"


class LongestMatch:
    """Counts the pieces of a word, longest first from the left.

    A character that is in no piece costs its number of UTF-8 bytes, as
    byte-fallback pieces do.
    """

    def __init__(self, pieces: list[str]):
        whole = {p: 1 for p in pieces if p}
        for char in {c for p in whole for c in p}:
            whole.setdefault(char, len(char.encode()))
        self.next: list[dict[str, int]] = [{}]
        cost = [0]
        for piece, n in whole.items():
            node = 0
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    cost.append(0)
                node = self.next[node][char]
            cost[node] = n
        self.link = [0] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for char, child in self.next[node].items():
                if cost[child]:
                    self.popped[child] = cost[child]
                else:  # the parent's pieces end here, and the rest goes on from its link
                    self.popped[child], at = self.popped[node], self.link[node]
                    while char not in self.next[at]:
                        self.popped[child] += self.popped[at]
                        at = self.link[at]
                    self.link[child] = self.next[at][char]
                queue.append(child)

    def count(self, word: str) -> int:
        node = total = 0
        for char in word:
            while char not in self.next[node]:
                if not node:
                    total += len(char.encode())
                    break
                total += self.popped[node]
                node = self.link[node]
            else:
                node = self.next[node][char]
        while node:
            total += self.popped[node]
            node = self.link[node]
        return total


@lru_cache(maxsize=4)
def _matcher(vocabulary: str) -> LongestMatch:
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    ids = range(model.vocab_size())
    special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
    return LongestMatch([model.id_to_piece(i) for i in ids if not special(i)])


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text.

    ``vocabulary`` is the path of a sentencepiece model that the executors can
    open. Words are cut at white space, and each begins with the word mark. A
    null or blank text has no tokens. Each distinct word of a block is read once.
    """
    table = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(vocabulary)
        for block in text_blocks(batches):
            offsets, words = split_words(block["text"])
            coded = words.dictionary_encode()
            lengths = np.array([matcher.count(WORD_START + w) for w in coded.dictionary.to_pylist()], np.int64)
            total = np.concatenate([[0], np.cumsum(lengths[coded.indices.to_numpy()], dtype=np.int64)])
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pa.array(np.diff(offsets)), pa.array(total[offsets[1:]] - total[offsets[:-1]])],
                names=["doc_id", "n_words", "n_tokens"],
            )

    return table.mapInArrow(count, f"doc_id {table.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")
