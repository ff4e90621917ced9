"""Conversations as training text, with a loss mask aligned to the tokens.

A conversation is rendered and encoded once, as a whole. The spans of its
assistant texts and the spans of its tokens are both sorted, so binary search
finds the tokens that overlap a text. The template's control strings are single
tokens, so no token reaches over the edge of a turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

#: A turn is TURN role SAYS text END. Every control string begins with "<|".
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escape(text: str) -> str:
    r"""Keep control strings out of a text: "<|" becomes "<\|", "<\|" becomes "<\\|", and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and the span of each turn's text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text: the way back from ``render``."""
    pairs = (turn.split(SAYS, 1) for turn in formatted.split(TURN)[1:])
    return [(unescape(role), unescape(text.removesuffix(END))) for role, text in pairs]


def tokens_in_spans(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Marks the tokens that overlap any of the sorted spans."""
    mask = np.zeros(len(starts), bool)
    for begin, end in spans:
        if end > begin:
            mask[np.searchsorted(ends, begin, side="right") : np.searchsorted(starts, end, side="left")] = True
    return mask


class Encoded(NamedTuple):
    text: str
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    mask: np.ndarray


@lru_cache(maxsize=4)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # a token's span holds its leading space
    tokenizer.add_special_tokens([TURN, SAYS, END])
    return tokenizer


def encode_conversation(turns: list[tuple[str, str]], tokenizer: str, learn: str = "assistant") -> Encoded:
    text, spans = render(turns)
    found = _tokenizer(tokenizer).encode(text, add_special_tokens=False)
    offsets = np.array(found.offsets, np.int32).reshape(-1, 2)
    learned = [span for (role, _), span in zip(turns, spans, strict=True) if role == learn]
    mask = tokens_in_spans(offsets[:, 0], offsets[:, 1], learned)
    return Encoded(text, np.array(found.ids, np.int32), offsets[:, 0], offsets[:, 1], mask)


def format_conversations(rows: DataFrame, tokenizer: str) -> DataFrame:
    """One training example per conversation from rows ``conv_id, turn, role, text``.

    Turns are ordered by ``turn``, null first, ties by role and text; null roles
    and texts are empty, and repeated rows stay. Only texts of the role
    ``assistant`` are learned. ``tokenizer`` is the path of a byte-level
    tokenizer file that the executors can open; the template adds three special
    tokens to it. Returns ``conv_id``, ``formatted``, ``input_ids``,
    ``token_starts`` and ``token_ends`` (in characters), and ``loss_mask``. An
    example is one row, so a conversation must fit in a task.
    """
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    kind = rows.schema["conv_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [
                    encode_conversation([(t["role"] or "", t["text"] or "") for t in turns], tokenizer)
                    for turns in part["turns"].to_pylist()
                ]
                text, *lists = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part["conv_id"], pa.array(text), *(pa.array(list(x)) for x in lists)],
                    names=["conv_id", "formatted", "input_ids", "token_starts", "token_ends", "loss_mask"],
                )

    return turns.mapInArrow(
        encode,
        f"conv_id {kind}, formatted string, input_ids array<int>, token_starts array<int>, "
        "token_ends array<int>, loss_mask array<boolean>",
    )


def learned_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The text under the loss mask, each character once, as it was before formatting."""
    parts, at = [], 0
    for begin, end in zip(starts[mask].tolist(), ends[mask].tolist(), strict=True):
        # Text between the parts is not learned, so a gap ends a turn's text.
        if begin > at and parts:
            parts.append("")
        parts[-1:] = [(parts[-1] if parts else "") + formatted[max(begin, at) : end]]
        at = max(at, end)
    return "".join(map(unescape, parts))
