"""Packing documents into training sequences of a fixed length.

Each task reads its documents once and keeps a fixed number of unfinished sequences open. A document
goes whole into the open sequence that it fills best. When it fits none and no more may be opened,
the fullest open sequence is topped up with the start of the document and closed. What is still open
at the end of a task is packed again, many tasks' leftovers at a time, until one group is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import lean, materialize
from tradelens.llm.tokens import default_tokenizer, word_encoder

#: Tasks, or groups of tasks, whose leftovers are packed together.
MERGED = 64
#: The highest part of a sequence's id says in which pass it was closed, the next part by which task.
PASS, TASK = 1 << 56, 1 << 28

SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("task", pa.int64()), ("closed", pa.bool_())])
COLUMNS = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
           "task long, closed boolean")


class _Packer:
    """Open sequences of one task; closed ones move to `rows`, a row for each piece."""

    def __init__(self, size: int, most_open: int, least_cut: int, first_id: int, task: int):
        self.size, self.most_open, self.least_cut = size, most_open, least_cut
        self.next_id, self.task = first_id, task
        self.open: list[tuple[int, list]] = []  # room left, pieces
        self.rows: list[tuple] = []

    def add(self, doc: int, start: int, ids: bytes, total: int) -> None:
        """Place token ids, four bytes each, that begin at `start` of a document of `total` ids."""
        while ids:
            n = len(ids) // 4
            if n >= self.size:
                self._emit([(doc, start, ids[:4 * self.size], total)])
                start, ids = start + self.size, ids[4 * self.size:]
                continue
            fits = [(room, i) for i, (room, _) in enumerate(self.open) if room >= n]
            if fits:
                room, i = min(fits)
                self.open[i][1].append((doc, start, ids, total))
                self.open[i] = (room - n, self.open[i][1])
                if room == n:
                    self._emit(self.open.pop(i)[1])
                return
            if len(self.open) < self.most_open:
                self.open.append((self.size - n, [(doc, start, ids, total)]))
                return
            room, i = min((room, i) for i, (room, _) in enumerate(self.open))
            pieces = self.open.pop(i)[1]
            if room >= self.least_cut:
                pieces.append((doc, start, ids[:4 * room], total))
                start, ids = start + room, ids[4 * room:]
            self._emit(pieces)

    def _emit(self, pieces: list, closed: bool = True) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids) // 4, ids, total, self.next_id, offset, self.task, closed))
            offset += len(ids) // 4
        self.next_id += 1

    def finish(self, closed: bool) -> None:
        for _, pieces in self.open:
            self._emit(pieces, closed)
        self.open = []

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * len(SCHEMA)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SCHEMA.types)], schema=SCHEMA)


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1,
         most_open: int = 16, least_cut: int = 8) -> DataFrame:
    """Pack the texts of `docs` (doc_id, text) into sequences of at most `length` tokens.

    Returns a row per piece: doc_id, start (the document's ids before it), length, ids (binary, four
    little-endian bytes per token id), doc_tokens (the document's ids, `end_id` at its end included),
    sequence_id and offset (the piece's place in that sequence). Every token id lies in exactly one
    piece, and a sequence's pieces leave no gap. Sequences end short only when the room left is under
    `least_cut` tokens, and once at the very end.

    A null text counts as empty: `end_id` alone. Rows without doc_id are packed with a null doc_id.
    Repeated rows are packed as often as they come; other columns are ignored; an empty table gives
    an empty result.
    """
    path = tokenizer or default_tokenizer()
    end = end_id.to_bytes(4, "little")

    @lean
    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        packer = _Packer(length, most_open, least_cut, task * TASK, task)
        encoder = word_encoder(path)
        for batch in batches:
            docs_of, texts = batch.column(0).to_pylist(), batch.column(1)
            for at in range(0, len(docs_of), 256):
                for doc, ids in zip(docs_of[at:at + 256],
                                    encoder.encode([t or "" for t in texts.slice(at, 256).to_pylist()])):
                    packer.add(doc, 0, ids + end, len(ids) // 4 + 1)
                yield packer.take()
        encoder.forget()
        packer.finish(closed=False)
        yield packer.take()

    def merge(first_id: int, last: bool):
        def merge_group(table: pa.Table) -> pa.Table:
            rows = sorted(table.to_pylist(), key=lambda r: (-r["length"], r["sequence_id"], r["offset"]))
            task = rows[0]["task"] // MERGED
            packer = _Packer(length, most_open, least_cut, first_id + task * TASK, task)
            for r in rows:
                packer.add(r["doc_id"], r["start"], r["ids"], r["doc_tokens"])
            packer.finish(closed=last)
            return pa.Table.from_batches([packer.take()])
        return merge_group

    packed = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                         .mapInArrow(first_pass, COLUMNS), "packed")
    done, left, number = packed.filter("closed"), packed.filter("not closed"), 0
    while (groups := left.agg(F.max("task")).first()[0]) is not None:
        number += 1
        last = groups < MERGED
        merged = materialize(left.groupBy(F.expr(f"task div {MERGED}"))
                             .applyInArrow(merge(number * PASS, last), COLUMNS), "merged")
        done, left = done.union(merged.filter("closed")), merged.filter("not closed")
        if last:
            break
    return done.drop("task", "closed")
