"""Token counts of whole texts, however long.

Most texts are made of the same few words, so a text is cut at its single
spaces, where the tokenizer cuts too, and each distinct piece is encoded once
in a task.  A huge text is encoded in chunks that
overlap, so that memory holds one chunk at a time.  A chunk may begin inside
a word, where its tokens differ from the whole text's.  Two neighbouring
chunks are spliced where both end a word at the same place: the tokenizer
splits a text into words from left to right and looks at nothing before a
word, so from a common end on both chunks read the same words.  If the
overlap holds no such place, it is widened, up to the last splice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.tokenizing import load

CHUNK = 1 << 16
OVERLAP = 256
#: Ends so near to a chunk's own end are not trusted: the tokenizer looks a
#: little ahead, and a special string might be cut off there.
MARGIN = 64
#: A space between two characters that are no white space.  A byte-level BPE
#: tokenizer begins a word there, whatever stands before or after.
CUT = re.compile(r"(?<=[!-~\u00C0-\u017F])(?= [!-~\u00C0-\u017F])")
#: Pieces whose token counts a task remembers at most; then it starts anew.
MOST_PIECES = 400_000


def _word_ends(tokenizer, text: str, at: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Where the words of ``text`` end, counted from ``at`` less, with the
    number of tokens up to there; the number of all tokens."""
    found = tokenizer.encode(text, add_special_tokens=False)
    if not len(found):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    # Special strings have no word number; each is a word of its own.
    words = np.array([-2 - i if w is None else w for i, w in enumerate(found.word_ids)])
    last = np.flatnonzero(np.append(words[1:] != words[:-1], True))
    ends = np.array(found.offsets, np.int64)[last, 1] + at
    # Words are numbered anew after a special string, so two in a row can
    # only be told apart by their places, which is all that is used here.
    return ends, last + 1, len(found)


def count_tokens(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP, margin: int = MARGIN) -> int:
    """How many tokens ``text`` has, encoded chunk by chunk."""
    at, end = 0, min(chunk, len(text))
    ends, upto, size = _word_ends(tokenizer, text[at:end], at)
    total = before = spliced = 0  # tokens counted; of this chunk before the splice; the splice
    while end < len(text):
        width = min(overlap, end - spliced)
        while True:
            begin = end - width
            reach = min(begin + max(chunk, 2 * width), len(text))
            more = _word_ends(tokenizer, text[begin:reach], begin)
            if begin == spliced:
                # The chunk begins at a proven place: nothing to align.
                place, cut, skip = spliced, before, 0
                break
            common = np.intersect1d(ends[(ends > spliced) & (ends <= end - margin)], more[0])
            if len(common):
                place = int(common[0])
                cut = int(upto[np.searchsorted(ends, place)])
                skip = int(more[1][np.searchsorted(more[0], place)])
                break
            width = min(2 * width, end - spliced)
        total += cut - before
        spliced, before, end = place, skip, reach
        ends, upto, size = more
    return total + size - before


class PieceCounts(dict):
    """Token counts of pieces of text, encoded when first asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        self.whole = any(" " in token.content for token in added)  # such a string might be cut

    def of(self, texts: list[str]) -> list[int]:
        pieces = [[text] if self.whole else CUT.split(text) for text in texts]
        if len(self) > MOST_PIECES:
            self.clear()
        new = list({p for some in pieces for p in some if p not in self})
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self[piece] = len(found)
        return [sum(map(self.__getitem__, some)) for some in pieces]


def add_token_counts(docs: DataFrame, tokenizer_file: str, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs`` (doc_id, text).

    ``tokenizer_file`` is the content of a byte-level BPE file.  Special
    strings in a text count as the library reads them by default.  A null
    text counts as empty: no bytes and no tokens.  Repeated rows are counted
    one by one, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_file)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(shared.value)
        pieces = PieceCounts(tokenizer)
        for batch in batches:
            texts = [value.as_py() or "" for value in batch.column(1)]
            counts = np.zeros(len(texts), np.int64)
            huge = np.array([len(text) > chunk for text in texts], bool)
            for i in np.flatnonzero(huge):
                counts[i] = count_tokens(tokenizer, texts[i], chunk)
            short = np.flatnonzero(~huge)
            for some in np.split(short, range(500, len(short), 500)):
                counts[some] = pieces.of([texts[i] for i in some])
            sizes = np.array([len(text.encode()) for text in texts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_bytes long, n_tokens long"
    )
