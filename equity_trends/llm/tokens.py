"""Token ids of many texts with a byte-level BPE tokenizer, one distinct piece at a time.

A byte-level BPE never merges across the start of a word that follows a
single space, so a text can be cut there and each distinct piece of a block
encoded once.  The ids are those of encoding the whole text.  Texts with other
white space around a space, where this does not hold, are encoded whole.

Nor does it merge a letter or digit with punctuation after it, so a word is encoded
once for all the marks that may close it.

Pieces are encoded many to a call, as words of one made-up text.  The tokens of
such a text are told apart by the bytes that each token stands for.  Words are kept
for the next blocks up to ``KEPT_WORDS``, so memory does not grow.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from equity_trends.llm.byte_words import text_bytes
from equity_trends.llm.words import text_blocks

PIECES_TOGETHER = 4_000
KEPT_WORDS = 300_000
PART_BYTES = 2 << 20
BLANK = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}]"
NOT_CUT = rf"{BLANK} (?:{BLANK}|$)"
BLANK_AT_AN_END = rf"^{BLANK}|{BLANK}$|^$"


def _gathered(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All runs of ``counts`` ids that begin at ``starts``, one after the other."""
    ends = np.cumsum(counts)
    return ids[np.repeat(starts - (ends - counts), counts) + np.arange(counts.sum())]


class PieceEncoder:
    """Encodes arrays of texts."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        # Marks that may close a word; those of an added token stay with the word, as it may end there.
        self._marks = "".join(c for c in string.punctuation if c not in "".join(added.values()))
        # A byte-level token has one character for each byte; an added one stands for itself.
        self._bytes = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self._bytes[i] = len(added[i].encode()) if i in added else len(token)
        self._kept = pa.array([], pa.string()), np.empty(0, np.uint32), np.empty(0, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, dtype=np.uint32) for f in found]

    def _encode_apart(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and the number of ids of each."""
        ids = [np.empty(0, np.uint32)]
        for i in range(0, len(pieces), PIECES_TOGETHER):  # an encoding takes far more memory than its ids
            ids += self._encode(pieces[i : i + PIECES_TOGETHER])
        return np.concatenate(ids), np.array([len(i) for i in ids[1:]], dtype=np.int64)

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that each follow a space and have no white space at an end."""
        ids, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for i in range(0, len(words), PIECES_TOGETHER):
            some = words.slice(i, PIECES_TOGETHER)
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some), " ")
            found = self._encode([" " + joined[0].as_py()])[0]
            reached = np.cumsum(self._bytes[found])
            ends = np.cumsum(pc.binary_length(some).to_numpy().astype(np.int64) + 1)
            stops = np.searchsorted(reached, ends)
            if reached[-1] == ends[-1] and (reached[stops] == ends).all():
                ids.append(found)
                counts.append(np.diff(stops, prepend=-1))
            else:  # a tokenizer that changes its input
                for more, into in zip(self._encode_apart([f" {w}" for w in some.to_pylist()]), (ids, counts)):
                    into.append(more)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same again, with the marks that close a word encoded apart from it."""
        bare = pc.ascii_rtrim(words, characters=self._marks)
        stems = pc.if_else(pc.match_substring_regex(bare, r"[\pL\pN]$"), bare, words)
        bounds, text = text_bytes(words)
        sizes = np.diff(bounds) - pc.binary_length(stems).to_numpy()
        closing = pa.py_buffer(_gathered(text, bounds[1:] - sizes, sizes))
        marks = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(np.append(0, np.cumsum(sizes))), closing)
        stems, marks = stems.dictionary_encode(), marks.dictionary_encode()
        found = [self._encode_stems(stems.dictionary), self._encode_apart(marks.dictionary.to_pylist())]
        ids, counts = (np.concatenate(parts) for parts in zip(*found))
        place = np.stack([stems.indices.to_numpy(), len(stems.dictionary) + marks.indices.to_numpy()], axis=1)
        return _gathered(ids, (np.cumsum(counts) - counts)[place.ravel()], counts[place.ravel()]), counts[place].sum(axis=1)

    def _encode_stems(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """What ``_encode_joined`` returns, with what earlier blocks' words have taught."""
        known = pc.index_in(words, value_set=self._kept[0])
        new = known.is_null().to_numpy(zero_copy_only=False)
        place = pc.fill_null(known, 0).to_numpy().astype(np.int64)
        place[new] = len(self._kept[0]) + np.arange(new.sum())
        added = words.filter(pa.array(new))
        both = zip(self._kept[1:], self._encode_joined(added))
        all_ids, all_counts = (np.concatenate(parts) for parts in both)
        starts = np.cumsum(all_counts) - all_counts
        if len(all_counts) <= KEPT_WORDS:
            self._kept = pa.concat_arrays([self._kept[0], added]), all_ids, all_counts
        else:  # words that have come again are likely to do so once more
            again = place[~new]
            self._kept = words.filter(pa.array(~new)), _gathered(all_ids, starts[again], all_counts[again]), all_counts[again]
        return _gathered(all_ids, starts[place], all_counts[place]), all_counts[place]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text.

        Splitting texts takes many times their memory, so it is done for ``PART_BYTES`` at a time.
        """
        found = [(np.empty(0, np.uint32), np.empty(0, np.int64))]
        found += [self._encode_part(part) for _, part in text_blocks(texts, PART_BYTES)]
        ids, counts = (np.concatenate(parts) for parts in zip(*found))
        return ids, counts

    def _encode_part(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, NOT_CUT)
        lists = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        pieces = lists.flatten().dictionary_encode()
        codes = pieces.indices.to_numpy().astype(np.int64)
        starts = lists.offsets.to_numpy().astype(np.int64)
        starts -= starts[0]
        words = pieces.dictionary
        # Pieces in the order they are encoded in: plain words, those with white space at an end, first words of texts.
        blank = pc.match_substring_regex(words, BLANK_AT_AN_END).to_numpy(zero_copy_only=False)
        plain, rest = np.flatnonzero(~blank), np.flatnonzero(blank)
        opening, which = np.unique(codes[starts[:-1]], return_inverse=True)
        taken = lambda at: words.take(pa.array(at)).to_pylist()
        spaced = [f" {w}" for w in taken(rest)]
        found = [self._encode_words(words.take(pa.array(plain))), self._encode_apart(spaced + taken(opening))]
        all_ids, counts = (np.concatenate(parts) for parts in zip(*found))
        place = np.empty(len(words), dtype=np.int64)
        place[np.concatenate([plain, rest])] = np.arange(len(words))
        places = place[codes]
        places[starts[:-1]] = len(words) + which
        ids = _gathered(all_ids, (np.cumsum(counts) - counts)[places], counts[places])
        of_text = np.diff(np.append(0, np.cumsum(counts[places]))[starts])
        if not pc.any(odd).as_py():
            return ids, of_text
        parts = np.split(ids, np.cumsum(of_text)[:-1])
        for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
            parts[i] = self._encode([texts[i].as_py()])[0]
        return np.concatenate(parts), np.array([len(p) for p in parts])


@lru_cache(maxsize=2)
def encoder(definition: str) -> PieceEncoder:
    """One encoder per process and tokenizer."""
    return PieceEncoder(definition)
