"""Loading a public tokenizer file inside tasks.

The driver reads the file once and sends its text, a few megabytes, to the
tasks; each Python worker builds the tokenizer once.
"""

from __future__ import annotations

import os
from functools import lru_cache

FILE = "byte_bpe_50k.json"


def read_file(folder: str | None = None, name: str = FILE) -> str:
    """The text of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=4)
def load(text: str, markers: tuple[str, ...] = ()):
    """The tokenizer of a byte-level BPE file, without padding or truncation.

    Its offsets cover every character, white space included.  ``markers``
    become tokens of their own, wherever their strings stand."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    if markers:
        tokenizer.add_special_tokens([AddedToken(m, normalized=False, special=True) for m in markers])
    return tokenizer
