"""Packing tokenized documents into fixed-length training windows.

Sum-of-squares online packing: a level array counts the partially filled
windows at every fill level, and each document goes to the level that keeps
the sum of the squared counts smallest.  That steers the levels towards
combinations that complete, without knowing what comes next.

Every task packs the documents of its own partition while it reads them, so
nothing is shuffled and memory holds only the windows that are still open.
Documents longer than a window first fill whole windows; their rest is
placed.  When too many windows are open, or a task's input ends, they fill each
other up, cutting documents where a window is full.  The last one is cut into
windows of power-of-two lengths, which training code needs not pad.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from evstar.llm.tokens import encoder

WINDOW = 1024
#: Open windows that a task holds at most, 16 MB of ids.
MOST_OPEN = 4096
#: The id that ends every document.
END_ID = 0

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")

#: doc_id, tokens before the piece, ids as bytes, tokens of the document
Piece = tuple[int, int, bytes, int]


class LevelPacker:
    """Open windows by fill level; ``place`` returns the windows it completes."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def choose(self, size: int) -> int:
        """The fill level to add ``size`` tokens to; 0 opens a new window.

        Moving a window from level h to h + size changes the sum of squares by
        2 * (counts[h + size] - counts[h]) + 2.  Levels 0 (new) and full are not
        counted, which saves the terms they would add.  Ties go to the fullest.
        """
        after = self.counts[size:] * 2 + 1
        after[-1] = 0
        before = 1 - 2 * self.counts[:len(after)]
        before[0] = 0
        change = after + before
        change[1:][self.counts[1:len(after)] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def place(self, piece: Piece) -> list[Piece] | None:
        size = len(piece[2]) // 4
        level = self.choose(size)
        pieces = self.open[level].pop() if level else []
        pieces.append(piece)
        if level:
            self.counts[level] -= 1
        if level + size == self.window:
            return pieces
        self.counts[level + size] += 1
        self.open[level + size].append(pieces)
        return None

    def complete(self) -> Iterator[list[Piece]]:
        """Completes the open windows from each other; one at most stays open."""
        rest = [(level, pieces) for level in range(self.window, 0, -1) for pieces in self.open[level]]
        self.__init__(self.window)
        while len(rest) > 1:
            level, pieces = rest.pop(0)
            while level < self.window and rest:
                other, giving = rest.pop()
                piece = giving.pop()
                taken, left = cut(piece, self.window - level)
                pieces.append(taken)
                level += len(taken[2]) // 4
                other -= len(taken[2]) // 4
                if left:
                    giving.append(left)
                if other:
                    rest.append((other, giving))
            if level < self.window:
                rest = [(level, pieces)]
                break
            yield pieces
        for level, pieces in rest:
            self.counts[level] += 1
            self.open[level].append(pieces)

    def close(self) -> Iterator[list[Piece]]:
        """All open windows; only the last ones are short."""
        yield from self.complete()
        for level, pieces in [(level, pieces) for level in range(self.window) for pieces in self.open[level]]:
            while level:
                size = 1 << (level.bit_length() - 1)
                level -= size
                part: list[Piece] = []
                while size:
                    taken, left = cut(pieces.pop(0), size)
                    part.append(taken)
                    size -= len(taken[2]) // 4
                    if left:
                        pieces.insert(0, left)
                yield part


def cut(piece: Piece, size: int) -> tuple[Piece, Piece | None]:
    """The first ``size`` tokens of a piece, and what is left of it."""
    doc_id, start, ids, total = piece
    if len(ids) <= 4 * size:
        return piece, None
    return (doc_id, start, ids[:4 * size], total), (doc_id, start + size, ids[4 * size:], total)


def pack_stream(documents: Iterator[tuple[int, bytes]], window: int = WINDOW,
                most_open: int = MOST_OPEN) -> Iterator[list[Piece]]:
    """Windows of pieces from (doc_id, ids) pairs; every id lies in exactly one piece."""
    packer = LevelPacker(window)
    for doc_id, ids in documents:
        total = len(ids) // 4
        piece: Piece | None = (doc_id, 0, ids, total)
        while piece and len(piece[2]) >= 4 * window:
            full, piece = cut(piece, window)
            yield [full]
        if piece and (done := packer.place(piece)):
            yield done
        if packer.counts.sum() > most_open:
            yield from packer.complete()
    yield from packer.close()


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document, with its window (``sequence_id``) and ``offset`` there.

    A null or empty text is the end id alone.  Repeated rows are packed as often
    as they occur; a null doc_id stays null.  An empty table gives no rows.
    Other columns are ignored.  Sequence ids are unique across tasks: the high
    32 bits are the partition's number.
    """
    end = np.array([END_ID], dtype="<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path).encode
        sequence = TaskContext.get().partitionId() << 32
        documents = ((d, encode(t) + end) for b in batches for d, t in zip(b["doc_id"].array, b["text"].array))
        rows: list[tuple] = []
        for pieces in pack_stream(documents, window):
            offset = 0
            for doc_id, start, ids, total in pieces:
                length = len(ids) // 4
                rows.append((None if pd.isna(doc_id) else int(doc_id), start, length, zlib.crc32(ids), total,
                             sequence, offset))
                offset += length
            sequence += 1
            if len(rows) >= 20_000:
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    columns = [c.split()[0] for c in PIECES.split(", ")]
    return docs.select("doc_id", "text").mapInPandas(pack, PIECES)
