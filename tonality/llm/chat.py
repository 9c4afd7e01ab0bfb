"""Conversations as training texts, with the loss on the assistant's words.

A conversation is rendered whole and encoded once, with offsets.  The turns'
text spans and the tokens' spans are both sorted, so binary search finds the
tokens of each assistant text; those carry the loss.  The strings that mark
turns are tokens of their own, and texts are escaped so that they never hold
one: a token therefore never reaches over the edge of a text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.tokenizing import load

START, TEXT, END = MARKERS = ("<|im_start|>", "<|im_text|>", "<|im_end|>")
#: A conversation is rendered in parts of about so many characters, cut
#: between turns, so that one of any length passes through a task.
PART = 1 << 20
BATCH = 1 << 22

FORMATTED = (
    "conv_id long, part int, text string, token_ids array<int>, "
    "loss_tokens array<array<int>>, loss_chars array<array<int>>"
)
SUMMARY = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    """``text`` without ``<|``, so without any control string."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of some turns (role, text) and the spans of the assistant's."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(pieces), spans


def tokens_within(offsets: np.ndarray, spans: list[tuple[int, int]]) -> list[list[int]]:
    """For each span that holds tokens, the first one and the one after the
    last.  A character of several tokens has them all."""
    if not spans or not len(offsets):
        return []
    first = np.searchsorted(offsets[:, 0], [a for a, _ in spans], "left")
    last = np.searchsorted(offsets[:, 1], [b for _, b in spans], "right")
    return [[int(a), int(b)] for a, b in zip(first, last, strict=True) if a < b]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list[tuple[str, str]]]]:
    """(conv_id, part, turns) from rows that are sorted by conversation."""
    now, part, turns, held = None, 0, [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if turns and (row[0] != now or held >= PART):
                yield now, part, turns
                part, turns, held = part + 1, [], 0
            if row[0] != now:
                now, part = row[0], 0
            turns.append((row[1] or "", row[2] or ""))
            held += len(turns[-1][0]) + len(turns[-1][1])
    if turns:
        yield now, part, turns


def format_conversations(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every conversation of ``rows`` (conv_id, turn, role, text), rendered.

    Returns ``FORMATTED``: a row for each part of a conversation, with the
    text, its tokens, and the ranges under the loss: of tokens, and of the
    characters that those tokens cover.  The parts of a conversation follow
    each other in one partition.  Turns are in order of ``turn``, null first;
    equal ones in order of role and text, and repeated rows are turns of
    their own.  A null role or text is empty.  Other columns are not read.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer_file)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(shared.value, MARKERS)
        names = ["conv_id", "part", "text", "token_ids", "loss_tokens", "loss_chars"]
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.list_(pa.int32()), *[pa.list_(pa.list_(pa.int32()))] * 2]

        def encoded(held: list) -> pa.RecordBatch:
            out = []
            found = tokenizer.encode_batch([text for *_, text, _ in held], add_special_tokens=False)
            for (conv, part, text, spans), one in zip(held, found, strict=True):
                offsets = np.array(one.offsets, np.int64).reshape(-1, 2)
                tokens = tokens_within(offsets, spans)
                chars = [[int(offsets[a, 0]), int(offsets[b - 1, 1])] for a, b in tokens]
                out.append((conv, part, text, one.ids, tokens, chars))
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names
            )

        held, size = [], 0
        for conv, part, turns in _parts(batches):
            held.append((conv, part, *render(turns)))
            size += len(held[-1][2])
            if size >= BATCH:
                yield encoded(held)
                held, size = [], 0
        if held:
            yield encoded(held)

    return (
        rows.select(
            F.col("conv_id").cast("long"),
            F.col("role").cast("string").alias("role"),
            F.col("text").cast("string").alias("text"),
            F.col("turn").cast("long").alias("turn"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(scan, FORMATTED)
    )


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The turns (role, text) of a rendered text."""
    for turn in text.split(START)[1:]:
        role, _, body = turn.partition(TEXT)
        yield unescape(role), unescape(body[: -len(END)])


def summarise(formatted: DataFrame) -> DataFrame:
    """``SUMMARY`` of each conversation, read back from its rendered parts:
    the digest of its turns, and length and digest of the text under the loss.

    ``formatted`` must hold a conversation's parts in order in one partition,
    as ``format_conversations`` returns them."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in SUMMARY.split(", ")]

        def told(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*rows, strict=True)], names)

        done, now = [], None
        for batch in batches:
            for conv, part, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part == 0:
                    if now:
                        done.append(close(now))
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text):
                    now[1] += 1
                    now[2].update(f"{role}\n{said}\n".encode())
                for a, b in spans:
                    said = unescape(text[a:b])
                    now[3] += len(said)
                    now[4].update(said.encode())
                now[5] += len(text)
            if done:
                yield told(done)
                done = []
        if now:
            yield told([close(now)])

    def close(now: list) -> tuple:
        return now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]

    return formatted.select("conv_id", "part", "text", "loss_chars").mapInArrow(scan, SUMMARY)
