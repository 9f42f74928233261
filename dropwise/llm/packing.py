"""Packing of documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.llm.store import expect_texts
from dropwise.llm.tokens import encoder

_PIECE = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"

#: doc_id, ids of the document before the piece, ids of the whole document, ids of the piece
Piece = tuple[int | None, int, int, np.ndarray]


class SumOfSquares:
    """Places each piece so that the squared counts of open windows per fill level stay smallest.

    Keeping these counts even leaves windows of many different rests open, so
    that a later piece is likely to fill one exactly.
    """

    def __init__(self, size: int) -> None:
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def level_for(self, length: int) -> int:
        """The fill level of the window that should take a piece; 0 for a new window."""
        if length >= self.size:
            return 0
        now = self.counts[1 : self.size - length + 1]
        change = 2 * (self.counts[length + 1 :] - now) + 2
        change[-1] -= 1  # a full window leaves the counts
        change[now == 0] = np.iinfo(np.int64).max
        fullest = len(change) - 1 - int(np.argmin(change[::-1]))
        return fullest + 1 if change[fullest] <= 2 * self.counts[length] + 1 else 0

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece into a window; returns the window if it is full now."""
        length = len(piece[3])
        level = self.level_for(length)
        window = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        window.append(piece)
        if level + length == self.size:
            return window
        self.open[level + length].append(window)
        self.counts[level + length] += 1
        return None

    def rest(self) -> Iterator[list[Piece]]:
        """Join the windows still open and cut them anew: full ones, then lengths that are powers of two."""
        pieces = [p for level in sorted(self.open, reverse=True) for w in self.open[level] for p in w][::-1]
        left = sum(len(p[3]) for p in pieces)
        while left:
            size = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= size
            window = []
            while size:
                doc, start, total, ids = pieces.pop()
                if len(ids) > size:
                    pieces.append((doc, start + size, total, ids[size:]))
                    ids = ids[:size]
                window.append((doc, start, total, ids))
                size -= len(ids)
            yield window


def pack(documents: Iterator[tuple[int | None, np.ndarray]], size: int) -> Iterator[list[Piece]]:
    """Windows of pieces from documents in the order they come; only long documents and the last windows are cut."""
    packer = SumOfSquares(size)
    for doc_id, ids in documents:
        for start in range(0, len(ids), size):
            window = packer.place((doc_id, start, len(ids), ids[start : start + size]))
            if window:
                yield window
    yield from packer.rest()


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode documents and pack them into sequences of ``size`` tokens, each task on its own.

    Returns one row per piece with its ids as little-endian 32-bit integers. A
    sequence shorter than ``size`` has a power of two tokens, so none needs
    padding. A null text is empty and leaves only the end id; repeated rows and
    rows without an id are packed like any other; other columns are ignored.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("the sequence length must be a power of two")

    expect_texts(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for k in range(0, len(batch), 500):
                    some = batch.slice(k, 500)
                    ids, counts = encode.encode(some.column(1), end_id)
                    ends = np.cumsum(counts)
                    for doc_id, a, b in zip(some.column(0).to_pylist(), (ends - counts).tolist(), ends.tolist()):
                        yield doc_id, ids[a:b]

        rows, sequence = [], TaskContext.get().partitionId() << 33
        for window in pack(documents(), size):
            offset = 0
            for doc_id, start, total, ids in window:
                rows.append((doc_id, start, total, sequence, offset, ids.astype("<u4").tobytes()))
                offset += len(ids)
            sequence += 1
            if len(rows) >= 200:
                yield _batch(rows)
                rows = []
        yield _batch(rows)

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    ).mapInArrow(run, _PIECE)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names=names)
