"""Splitting columns of texts into words, many texts at a time.

The text operators work on Arrow arrays inside tasks.  A block of texts is
split once, and each distinct word of the block gets a number, so anything
that depends on the word alone (a hash, a score, token ids) is computed once
per distinct word and looked up for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut ``texts`` into slices of about ``max_bytes`` each (one text at least), with their start rows.

    After the last one, memory that Arrow holds free goes back: a Python worker
    lives on after its task, beside those of other tasks.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """The words of a block: ``codes[starts[i]:starts[i + 1]]`` index text i's words in ``vocabulary``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    @property
    def owners(self) -> np.ndarray:
        """The row of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def number_words(lists: pa.Array) -> Words:
    """Number the distinct strings in a list array; empty strings are no words."""
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:
        real = codes != empty
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return Words(codes, starts, encoded.dictionary)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """The white-space separated words of each text; a null text has none."""
    texts = pc.fill_null(texts, "")
    return number_words(pc.utf8_split_whitespace(pc.utf8_lower(texts) if lower else texts))
