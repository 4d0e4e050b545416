"""Removal of passages that repeat, within a text or across texts.

Every window of `width` words has a 64-bit rolling hash. Tasks sort the windows they read, settle the repeats
among them, and send the others by hash to where equal windows of all tasks meet. A window that also
starts earlier is sent back to its document; such windows merge into the longest stretches to remove.

Windows travel packed: hashes as they are, document ids and starts as compressed differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import shuffle_partitions

#: Bytes of text whose windows, or whose words, meet in one group; windows that a task sorts at once.
GROUP_BYTES, SORTED = 8 << 20, 1 << 20
_BASE = 0x9E3779B97F4A7C15


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The Rabin-Karp hash, modulo 2^64, of every `width` values in a row.

    Windows of 2, 4, 8... values are put together from two halves, and `width` from its binary digits.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done, part, size = np.zeros(len(values), np.uint64), 0, values, 1
    while True:
        if width & size:
            total = total[:len(part) - done] * np.uint64(pow(_BASE, size, 2**64)) + part[done:]
            done += size
        if done == width:
            return total[:n]
        part = part[:-size] * np.uint64(pow(_BASE, size, 2**64)) + part[size:]
        size *= 2


def _pack(docs: np.ndarray, starts: np.ndarray) -> bytes:
    parts = np.diff(docs, prepend=0).astype("<i8"), np.diff(starts, prepend=0).astype("<i4")
    return zstandard.ZstdCompressor(1).compress(b"".join(p.tobytes() for p in parts))


def _unpack(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    docs, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for p in packed:
        raw = zstandard.ZstdDecompressor().decompress(p)
        n = len(raw) // 12
        docs.append(np.cumsum(np.frombuffer(raw, "<i8", n)))
        starts.append(np.cumsum(np.frombuffer(raw, "<i4", n, 8 * n), dtype=np.int64))
    return np.concatenate(docs), np.concatenate(starts)


def _later(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices of the windows whose hash also comes at a smaller (document, start)."""
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    runs = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    runs = runs[np.lexsort((starts[runs], docs[runs], hashes[runs]))]
    if not len(runs):
        return runs
    new = np.concatenate([[True], hashes[runs[1:]] != hashes[runs[:-1]]])
    first = runs[np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))]
    return runs[(docs[runs] != docs[first]) | (starts[runs] != starts[first])]


def _slices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each key with the indices that have it, in their order."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(keys[part[0]]), part


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove from the texts of `docs` (doc_id, text) what repeats an earlier passage of `width` words or more.

    Words lie between ASCII white space. A word goes if a window of `width` words over it also starts
    earlier: in a document with a smaller id, or earlier in the same one. Windows are judged on the
    input, so the first copy of a passage always stays whole.

    Returns doc_id, n_words, removed (array of the longest stretches, from word `start` up to `end`) and
    text (the words that stay, joined by spaces). Null texts have no words. Rows without doc_id are
    left out. Rows that repeat a doc_id count as one document and each get a row. Other columns are
    ignored; an empty table gives an empty result. Windows are equal if their 64-bit hashes are.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"),
                                                    F.col("text").cast("string").cast("binary"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(shuffle_partitions(docs), size // GROUP_BYTES) | 1

    def send_back(docs_of: np.ndarray, starts: np.ndarray) -> tuple[list[int], list[bytes]]:
        back = [(key, _pack(docs_of[i], starts[i])) for key, i in _slices(docs_of % groups)]
        return [key for key, _ in back], [packed for _, packed in back]

    def spread(read: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        """Windows by their hash; with null hashes, those already known to repeat, as one row."""
        read.sort(key=lambda pair: pair[0])
        counts = [len(h) for _, h in read]
        hashes = np.concatenate([h for _, h in read])
        docs_of = np.repeat(np.array([doc for doc, _ in read], np.int64), counts)
        starts = np.concatenate([np.arange(n) for n in counts])
        known = np.sort(_later(hashes, docs_of, starts))
        rows = [(int(hashes[0] % np.uint64(groups)), None, _pack(docs_of[known], starts[known]))] if len(known) else []
        left = np.ones(len(hashes), bool)
        left[known] = False
        hashes, docs_of, starts = hashes[left], docs_of[left], starts[left]
        for key, i in _slices((hashes % np.uint64(groups)).astype(np.uint32)):
            rows.append((key, hashes[i].tobytes(), _pack(docs_of[i], starts[i])))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                                          names=["key", "hashes", "windows"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, n = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = window_hashes(word_hashes((text.as_py() or b"").split()), width)
                if len(hashes):
                    read.append((doc, hashes))
                    n += len(hashes)
                if n >= SORTED:
                    yield spread(read)
                    read, n = [], 0
        if read:
            yield spread(read)

    def meet(table: pa.Table) -> pa.Table:
        hashes, packed = table.column("hashes").to_pylist(), table.column("windows").to_pylist()
        docs_of, starts = _unpack([p for h, p in zip(hashes, packed) if h is not None])
        later = np.sort(_later(np.frombuffer(b"".join(h for h in hashes if h is not None), np.uint64), docs_of, starts))
        known = _unpack([p for h, p in zip(hashes, packed) if h is None])
        keys, back = send_back(np.concatenate([docs_of[later], known[0]]), np.concatenate([starts[later], known[1]]))
        return pa.table({"key": pa.array(keys, pa.int64()), "windows": pa.array(back, pa.binary())})

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(1)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids % groups), batch.column(0), pa.array(
                [pack.compress(t or b"") for t in batch.column(1).to_pylist()], pa.binary())], names=["key", "doc_id", "packed"])

    def remove(texts: pa.Table, back: pa.Table) -> pa.Table:
        docs_of, starts = _unpack(back.column("windows").to_pylist())
        order = np.argsort(docs_of, kind="stable")
        docs_of, starts = docs_of[order], starts[order]
        ids = texts.column("doc_id").to_numpy()
        lows, highs = np.searchsorted(docs_of, ids), np.searchsorted(docs_of, ids, "right")
        unpack, counts, removed, kept = zstandard.ZstdDecompressor(), [], [], []
        for packed, lo, hi in zip(texts.column("packed"), lows, highs):
            words = unpack.decompress(packed.as_py()).split()
            counts.append(len(words))
            spans = []
            if hi > lo:
                first = np.minimum(np.bincount(starts[lo:hi], minlength=len(words) + 1), 1)
                gone = np.cumsum(first[:len(words)] - np.concatenate([np.zeros(width, int), first])[:len(words)]) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
                last, left = 0, []
                for a, b in zip(edges[::2], edges[1::2]):
                    left += words[last:a]
                    last = b
                words = left + words[last:]
            removed.append(spans)
            kept.append(b" ".join(words))
        return pa.table({"doc_id": texts.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                         "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         "text": pa.array(kept, pa.binary()).cast(pa.string())})

    back = (docs.mapInArrow(windows, "key long, hashes binary, windows binary")
            .groupBy("key").applyInArrow(meet, "key long, windows binary"))
    return (docs.mapInArrow(pack_texts, "key long, doc_id long, packed binary").groupBy("key")
            .cogroup(back.groupBy("key"))
            .applyInArrow(remove, "doc_id long, n_words long, removed array<struct<start:long,end:long>>, text string"))
