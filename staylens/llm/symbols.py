"""Texts as arrays of folded characters: letters and digits without case, everything between them one gap."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from staylens.llm.words import text_buffer


@lru_cache(1)
def alphanumeric() -> np.ndarray:
    """For each code point the lower-case letter or digit it stands for, or 0."""
    out = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        x = chr(c)
        if x.isalnum():
            out[c] = ord(x.lower()[0])
    return out


def fold(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of consecutive rows, the row bounds in them, and each symbol's character position in its buffer part.

    ``table`` maps code points to symbols; of a run of zeros one is kept.
    """
    part = data[offsets[0]:offsets[-1]]
    try:
        text = part.tobytes().decode("utf-8")
    except UnicodeDecodeError:  # bytes that are no UTF-8 become replacement characters
        rows = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])]
        data, offsets = text_buffer(pa.array(rows, pa.large_string()))
        return fold(data, offsets, table)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lead = np.zeros(len(part) + 1, np.int64)
    np.cumsum((part & 0xC0) != 0x80, out=lead[1:])
    bounds = lead[offsets - offsets[0]]
    symbols = table[codes]
    keep = symbols != 0
    keep[1:] |= keep[:-1]
    at = np.zeros(len(symbols) + 1, np.int64)
    np.cumsum(keep, out=at[1:])
    return symbols[keep], at[bounds], np.flatnonzero(keep)
