"""Pack tokenized documents into training sequences of several context sizes."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tacticlens.llm.byte_bpe import default_tokenizer, fragment_encoder
from tacticlens.llm.words import slices

#: Tokens of short pieces a task holds before it packs them.
POOLED = 1 << 20
#: A window's number is its task's number times this, plus its place there.
PER_TASK = 1 << 33


class TierPacker:
    """Fill windows of a few sizes with pieces, the longest pieces first.

    Full windows' worth of a long document leave as they come.  What remains of
    each document waits in the pool of the smallest tier that holds it.  Each
    tier's windows start with its own pieces, and their gaps take the longest
    shorter pieces that fit; a last gap is closed by cutting one more piece.
    """

    def __init__(self, tiers: tuple[int, ...], step_tokens: int) -> None:
        self.tiers, self.step_tokens = sorted(tiers), step_tokens
        self.pools: list[list[tuple]] = [[] for _ in self.tiers]
        self.waiting = self.windows = 0
        self.by_size = dict.fromkeys(self.tiers, 0)

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[tuple]:
        top, start = self.tiers[-1], 0
        while len(ids) - start >= top:
            yield from self._window(top, [(top, doc, start, ids, start)])
            start += top
        if start < len(ids):
            self._wait((len(ids) - start, doc, start, ids, start))
        if self.waiting >= POOLED:
            yield from self.pack()

    def _wait(self, piece: tuple) -> None:
        tier = next(i for i, size in enumerate(self.tiers) if size >= piece[0])
        insort(self.pools[tier], piece, key=lambda p: p[0])
        self.waiting += piece[0]

    def _take(self, most: int) -> tuple | None:
        """The longest waiting piece of at most ``most`` tokens."""
        for pool in reversed(self.pools):
            if at := bisect_right(pool, most, key=lambda p: p[0]):
                self.waiting -= pool[at - 1][0]
                return pool.pop(at - 1)
        return None

    def _window(self, size: int, pieces: list[tuple]) -> Iterator[tuple]:
        number, offset = self.windows, 0
        # Each size counts its own steps; interleaved numbers keep the sizes' groups apart.
        step = self.by_size[size] * size // self.step_tokens * len(self.tiers) + self.tiers.index(size)
        self.windows += 1
        self.by_size[size] += 1
        for length, doc, start, ids, _ in pieces:
            yield doc, start, length, ids[start:start + length].tobytes(), len(ids), number, offset, size, step
            offset += length

    def pack(self) -> Iterator[tuple]:
        """Fill windows while the waiting pieces can fill one to its end."""
        for tier in range(len(self.tiers) - 1, -1, -1):
            size = self.tiers[tier]
            while self.pools[tier] and self.waiting >= size:
                gap, pieces = size, []
                while gap:
                    piece = self._take(gap)
                    if piece is None:  # only longer ones wait: cut the shortest
                        piece = next(pool for pool in self.pools if pool).pop(0)
                        self.waiting -= piece[0]
                        length, doc, start, ids, _ = piece
                        self._wait((length - gap, doc, start + gap, ids, start + gap))
                        piece = (gap, doc, start, ids, start)
                    pieces.append(piece)
                    gap -= piece[0]
                yield from self._window(size, pieces)

    def finish(self) -> Iterator[tuple]:
        """Pack all that waits; only the last window may stay short."""
        yield from self.pack()
        pieces = [p for pool in self.pools for p in pool]
        self.pools, self.waiting = [[] for _ in self.tiers], 0
        left = sum(p[0] for p in pieces)
        while left:
            size = max((t for t in self.tiers if t <= left), default=self.tiers[-1])
            gap, inside = size, []
            while gap and pieces:
                length, doc, start, ids, _ = pieces.pop()
                used = min(length, gap)
                inside.append((used, doc, start, ids, start))
                if used < length:
                    pieces.append((length - used, doc, start + used, ids, start + used))
                gap -= used
            left -= size - gap
            yield from self._window(size, inside)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, tiers: tuple[int, ...] = (128, 256, 512, 1024),
                   step_tokens: int = 8192, end_id: int = 0) -> DataFrame:
    """Pack every document's tokens into windows of the sizes in ``tiers``.

    ``tokenizer`` is the JSON file of a byte-level BPE, by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.  Each document
    ends with ``end_id``; null and empty texts hold that id alone.

    Each task packs the documents it reads, so nothing is shuffled; only its
    last window can be short.  Returns one row per piece: doc_id, start
    (tokens of its document before it), length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id, offset (its place in the window), window
    (the size it is padded to) and step_group (windows of one size with
    ``step_tokens`` tokens in all, for steps of equal cost).  Repeated rows are
    packed each; a null doc_id stays null; other columns are ignored.
    """
    path = tokenizer or default_tokenizer()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step_group"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = fragment_encoder(path), TierPacker(tiers, step_tokens)
        base = TaskContext.get().partitionId() * PER_TASK

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for start, end, texts in slices(batch.column(1)):
                    ids, bounds = encoder.encode(texts)
                    for i, doc in enumerate(batch.column(0).slice(start, end - start).to_pylist()):
                        yield from packer.add(doc, np.append(ids[bounds[i]:bounds[i + 1]], end_id).astype("<u4"))
            yield from packer.finish()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = [list(c) for c in zip(*rows)]
            columns[5] = [base + n for n in columns[5]]
            columns[8] = [base + n for n in columns[8]]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        rows: list[tuple] = []
        for piece in pieces():
            rows.append(piece)
            if len(rows) == 2000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
             "window int, step_group long")
