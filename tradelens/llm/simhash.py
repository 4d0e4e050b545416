"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Fingerprints within `radius` bits agree in at least two of `radius` + 2 stretches of bits, so only those
that share two stretches are compared. Large groups are cut into cells of bounded size. A cell stores bit planes: one
64-bit word holds the same bit of 64 fingerprints. Bitwise counters add up the differing bits of 64
pairs at a time, and words in which every pair is past the radius are dropped early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import components, local_roots, materialize

#: Fingerprints that one cell takes from each of its two parts, on average.
CELL = 2048
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE = np.arange(8, dtype=np.int64) * 256
_ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes, size: int) -> int:
    """The signed 64-bit SimHash of a text's shingles of `size` words, repeats included; 0 without words.

    Words lie between ASCII white space, and A-Z count as a-z. A bit is 1 if it is set in more than
    half of the shingles' XXH64 hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)])) if len(words) > size else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.dtype("<u8"))
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE).ravel(), minlength=2048).reshape(8, 256)
    return int(np.packbits(2 * (seen @ _BITS) > len(hashes), bitorder="little").view("<i8")[0])


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs i < j of 64-bit fingerprints that differ in at most `radius` bits."""
    n = len(prints)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    width = -(-n // 64)
    columns = np.ascontiguousarray(np.pad(bits, ((0, 64 * width - n), (0, 0))).T)
    planes = np.ascontiguousarray(np.packbits(columns, axis=1, bitorder="little")).view("<u8")
    flips = (bits.T * _ALL).astype(np.uint64)  # a query's bit, in all places of a word
    query, word = np.nonzero(np.arange(width)[None, :] >= np.arange(n)[:, None] // 64)
    # The counters start so high that the count after `radius` runs over.
    digits = max(1, int(radius).bit_length())
    count = [np.full(len(query), _ALL if (2**digits - 1 - radius) >> d & 1 else 0, np.uint64) for d in range(digits)]
    over = np.zeros(len(query), np.uint64)
    for b in range(64):
        carry = planes[b][word] ^ flips[b][query]
        for d in range(digits):
            count[d], carry = count[d] ^ carry, count[d] & carry
        over |= carry
        if b % 4 == 3:
            live = over != _ALL
            if not live.all():
                query, word, over, count = query[live], word[live], over[live], [c[live] for c in count]
    at, place = np.nonzero(np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    i, j = query[at], word[at] * 64 + place
    real = (j > i) & (j < n)
    return i[real], j[real]


def _links(docs: np.ndarray, prints: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links that join the close fingerprints of one cell: each document with the smallest it reaches."""
    docs, first = np.unique(docs, return_index=True)
    root = local_roots(*close_pairs(prints[first].view(np.uint64), radius), len(docs))
    linked = root != np.arange(len(docs))
    return pa.RecordBatch.from_pydict({"a": docs[linked], "b": docs[root[linked]]})


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group the texts of `docs` (doc_id, text) whose fingerprints are linked by at most `radius` bits.

    Returns doc_id, fingerprint (16 lower-case hex digits) and component_id, the smallest doc_id that
    links lead to. Null texts and texts without words have the fingerprint zero, which is linked like
    any other. Rows without doc_id are left out; repeated rows each get a row; other columns are
    ignored; an empty table gives an empty result.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([fingerprint(t or b"", shingle) for t in batch.column(1).to_pylist()], pa.int64())],
                names=["doc_id", "bits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns]))
            rows = np.concatenate(held, axis=1)
            while rows.shape[1] > 2 * CELL:  # cut where a cell ends
                ends = np.flatnonzero(np.diff(rows[0])) + 1
                cut = ends[min(np.searchsorted(ends, CELL), len(ends) - 1)] if len(ends) else 0
                if not cut:
                    break
                yield _links(rows[1, :cut], rows[2, :cut], radius)
                rows = rows[:, cut:]
            held = [rows]
        if held and held[0].shape[1]:
            yield _links(held[0][1], held[0][2], radius)

    prints = materialize(docs.filter("doc_id is not null")
                         .select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
                         .mapInArrow(compute, "doc_id long, bits long"), "fingerprints")
    alike = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")

    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    stretches = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [np.uint64(a | b).astype(np.int64).item() for a, b in combinations(stretches, 2)]
    keyed = alike.select("first", "bits", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / CELL)
    mine = F.pmod(F.xxhash64("bits", F.lit("part")), parts)
    cells = (keyed.join(sizes, "key").select("key", "first", "bits", mine.alias("i"),
                                             F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("j"))
             .select(F.xxhash64("key", F.least("i", "j"), F.greatest("i", "j")).alias("cell"), "first", "bits"))
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")
    roots = components(links)
    groups = alike.join(roots, F.col("first") == F.col("node"), "left").select(
        "bits", F.coalesce("root", "first").alias("component_id"))
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
