"""Packing token ids into sequences of fixed length, in document order.

Each partition is read as one stream of tokens, every document ending with
``END_ID``.  Dynamic programming chooses where to cut the stream: a window costs
its padding plus a penalty for where it ends -- none after a document, a little
after a sentence, more inside one.  With p the position of a cut, the cheapest
way to a cut j is

    cost(j) = penalty(j) + length - p(j) + min(cost(i) + p(i)),  p(j) - p(i) <= length,

and a monotone queue keeps the minimum over the sliding range of i, so the work
is linear in the number of possible cuts.

Tokens are packed as they arrive and the last, unfinished window of a block of
texts moves on to the next block, so memory does not depend on the partition's
size and only its last sequence ends early.  Documents never cross partitions
and nothing is shuffled.

Edge cases: null and empty texts are documents of ``END_ID`` alone; texts longer
than a sequence are cut as often as needed; repeated rows are packed as often
as they occur; an empty table gives no sequence.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from equity_trends.llm.tokens import PieceEncoder, encoder
from equity_trends.llm.words import text_blocks
from equity_trends.sources.tables import table_path

LENGTH = 2_048
END_ID = 1
SENTENCE_PENALTY = 4
WORD_PENALTY = 48
WORD_CUT_EVERY = 64
BLOCK_BYTES = 4 << 20
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, length: int = LENGTH) -> list[int]:
    """Indices of the cuts to make, the first and the last position among them.

    ``positions`` rise strictly and leave no gap over ``length``.
    """
    at, penalty = positions.tolist(), penalties.tolist()
    reach = [at[0]]  # cost(i) + p(i)
    before = [0]
    queue = deque([0])
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > length:
            queue.popleft()
        i = queue[0]
        before.append(i)
        reach.append(penalty[j] + length + reach[i])
        while queue and reach[queue[-1]] >= reach[j]:
            queue.pop()
        queue.append(j)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return cuts[::-1]


@dataclass
class Stream:
    """Tokens not packed yet, with the documents they belong to."""

    ids: np.ndarray
    doc_ids: list  # of each document in ``ids``
    ends: np.ndarray  # where each document ends in ``ids``
    sizes: np.ndarray  # tokens of each whole document, also where its start is packed already


def _possible_cuts(stream: Stream, sentence_end: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions after documents, after sentences and, now and then, between words; with their penalties."""
    kinds = np.full(len(stream.ids) + 1, -1, dtype=np.int8)
    kinds[0 :: min(WORD_CUT_EVERY, length)] = WORD_PENALTY
    kinds[1:][sentence_end[stream.ids]] = SENTENCE_PENALTY
    kinds[stream.ends] = 0
    kinds[[0, -1]] = 0
    positions = np.flatnonzero(kinds >= 0)
    return positions, kinds[positions]


def _pieces(stream: Stream, cuts: np.ndarray, first_sequence: int, with_ids: bool) -> dict[str, list | np.ndarray]:
    """One row per document and window that overlap, for the windows between ``cuts``."""
    inner = stream.ends[stream.ends < cuts[-1]]
    edges = np.union1d(cuts, inner)
    starts, stops = edges[:-1], edges[1:]
    doc = np.searchsorted(stream.ends, starts, side="right")
    window = np.searchsorted(cuts, starts, side="right") - 1
    raw = stream.ids.astype("<u4", copy=False)
    rows = {
        "doc_id": pa.array([stream.doc_ids[d] for d in doc], pa.int64()),
        "start": stream.sizes[doc] - (stream.ends[doc] - starts),
        "length": stops - starts,
        "ids_crc32": np.array([zlib.crc32(raw[a:b]) for a, b in zip(starts, stops)], dtype=np.int64),
        "doc_tokens": stream.sizes[doc],
        "sequence_id": first_sequence + window,
        "offset": starts - cuts[window],
    }
    if with_ids:
        packed = pa.array(raw[edges[0] : edges[-1]].astype(np.int32))
        rows["ids"] = pa.ListArray.from_arrays(pa.array(edges - edges[0], pa.int32()), packed)
    return rows


def _pack_partition(
    batches: Iterator[pa.RecordBatch], tokens: PieceEncoder, length: int, end_id: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    vocabulary = tokens.tokenizer.get_vocab()
    sentence_end = np.zeros(max([end_id, *vocabulary.values()]) + 1, dtype=bool)
    sentence_end[[i for token, i in vocabulary.items() if token[-1:] in ".!?Ċ"]] = True  # Ċ: a line break
    sequence = TaskContext.get().partitionId() << 33
    left = Stream(np.empty(0, np.uint32), [], np.empty(0, np.int64), np.empty(0, np.int64))
    blocks = ((b.column(0), start, texts) for b in batches for start, texts in text_blocks(b.column(1), BLOCK_BYTES))
    for doc_ids, start, texts in blocks:
        ids, counts = tokens.encode(texts)
        ends = np.cumsum(counts)
        left = Stream(
            np.concatenate([left.ids, np.insert(ids, ends, end_id).astype(np.uint32)]),
            left.doc_ids + doc_ids.slice(start, len(texts)).to_pylist(),
            np.concatenate([left.ends, len(left.ids) + ends + np.arange(1, len(ends) + 1)]),
            np.concatenate([left.sizes, counts + 1]),
        )
        positions, penalties = _possible_cuts(left, sentence_end, length)
        cuts = positions[choose_cuts(positions, penalties, length)]
        if len(cuts) > 2:  # the last window waits for more
            rows = _pieces(left, cuts[:-1], sequence, with_ids)
            yield pa.RecordBatch.from_pydict(rows)
            sequence += len(cuts) - 2
            packed, done = cuts[-2], int(np.searchsorted(left.ends, cuts[-2], side="right"))
            left = Stream(left.ids[packed:], left.doc_ids[done:], left.ends[done:] - packed, left.sizes[done:])
    if len(left.ids):
        yield pa.RecordBatch.from_pydict(_pieces(left, np.array([0, len(left.ids)]), sequence, with_ids))


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a byte-level BPE definition, read where this is
    called and sent to the executors.  Returns one row per piece of a document:
    doc_id, start (its tokens before the piece), length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id, offset (in the
    sequence) and, if ``with_ids``, the ids.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_partition(batches, encoder(definition.value), length, end_id, with_ids)

    columns = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(pack, PIECES + (", ids array<int>" if with_ids else ""))


def default_tokenizer() -> str:
    """The 50k byte-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens; columns as ``pack_documents``."""
    return pack_documents(spark.read.parquet(table_path(root, "documents")), default_tokenizer())
