"""Words of many texts at once, told apart by their bytes.

Where words end at ASCII characters only, a table with one class for each byte
value finds them without looking at characters: UTF-8 uses no ASCII byte inside
a longer character.  A to Z become lower case; all other letters stay.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BETWEEN, WORD, BREAK = 0, 1, 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def byte_classes(between: str, breaks: str = "") -> np.ndarray:
    """The class of each byte: between words, part of one, or a break that no phrase crosses."""
    classes = np.full(256, WORD, dtype=np.uint8)
    classes[[ord(c) for c in between]] = BETWEEN
    classes[[ord(c) for c in breaks]] = BREAK
    return classes


@dataclass
class FoundWords:
    """All words in order: their number in ``vocabulary``, the row of their text and their piece between breaks."""

    codes: np.ndarray
    owners: np.ndarray
    pieces: np.ndarray
    vocabulary: pa.Array


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts and the last one ends, and the bytes of all; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return bounds - bounds[0], np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]


def find_words(texts: pa.Array, classes: np.ndarray) -> FoundWords:
    """The words of each text; a null text has none."""
    bounds, text = text_bytes(texts)
    kinds = classes[text]
    begins = np.zeros(len(text) + 1, dtype=bool)
    begins[bounds[:-1]] = True
    begins = begins[:-1]
    inside = kinds == WORD
    opens = inside & begins
    opens[1:] |= inside[1:] & ~inside[:-1]
    starts = np.flatnonzero(opens)
    letters = LOWER[text[inside]]
    cuts = np.append(np.flatnonzero(opens[inside]), len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(letters))
    encoded = words.dictionary_encode()
    return FoundWords(
        codes=encoded.indices.to_numpy().astype(np.int64),
        owners=np.searchsorted(bounds, starts, side="right") - 1,
        pieces=np.cumsum(begins | (kinds == BREAK), dtype=np.int32)[starts],
        vocabulary=encoded.dictionary.cast(pa.string()),
    )
