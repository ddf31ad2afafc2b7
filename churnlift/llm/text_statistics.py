"""Word, symbol and repetition counts of whole texts.

Words are runs of characters other than space and ``\\x09`` to ``\\x0D``. A null
or blank text has no words and zero counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echo_words", "n_upper", "n_punct", "n_digits"]
COUNTS_SCHEMA = ", ".join(f"{c} long" for c in COUNTS)

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_PUNCT = b"!?.,;:"
_DIGITS = b"0123456789"
_CONTINUATION = bytes(range(0x80, 0xC0))
_MULTIPLIERS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(WINDOW)], dtype=np.uint64)


def repeated_window_words(words: list[bytes]) -> int:
    """Words lying in a window of eight words that occurs twice or more in the
    list, the first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    codes = codes ^ (codes >> np.uint64(29))
    windows = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        windows += codes[k:k + n] * _MULTIPLIERS[k]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(n, dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def echoed_words(words: list[bytes]) -> int:
    """Words equal to the word before them."""
    return sum(map(eq, words, islice(words, 1, None)))


def repeated_lines(raw: bytes) -> int:
    """Lines with at least one word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()

    def of(chars: bytes) -> int:
        return len(raw) - len(raw.translate(None, chars))

    word_chars = len(raw) - of(SPACES) - of(_CONTINUATION)
    return (len(words), word_chars, of(SYMBOLS), repeated_lines(raw), repeated_window_words(words),
            echoed_words(words), of(_UPPER), of(_PUNCT), of(_DIGITS))


def count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace column ``text`` of every batch by its ``COUNTS``."""
    for batch in batches:
        counts = pd.DataFrame([count_text(t) for t in batch["text"]], columns=COUNTS, dtype="int64")
        yield pd.concat([batch.drop(columns="text").reset_index(drop=True), counts], axis=1)
