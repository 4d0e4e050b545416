"""Passages that occur more than once, by a sparse suffix array.

A suffix is a text from some word on. Only suffixes at minimisers are kept: places whose next `seed` words
have the smallest hash around, so that equal passages keep the same places. Suffixes whose seed occurs once
are left out. The others are sorted, by what follows and by what comes before, and neighbours in
either order are compared word by word to both sides. No other suffix shares more words to the right than a
neighbour in the first order, nor more to the left than one in the second, so every window that repeats lies
between these two bounds. Equal windows then meet by hash, which settles the windows that two
different neighbours vouch for and finds the first document that holds each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tradelens.llm.common import materialize
from tradelens.llm.repeated_passages import window_hashes, word_hashes

#: Suffixes that are compared at once.
CHUNK = 20_000


def minimisers(values: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the seeds that are smallest in some passage of `length` words, the first of equals."""
    hashes = window_hashes(values, seed)
    span = length - seed + 1
    if len(hashes) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places = np.unique(np.lib.stride_tricks.sliding_window_view(hashes, span).argmin(1) + np.arange(len(hashes) - span + 1))
    return places, hashes[places]


def _common(words: np.ndarray, known: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words rows a and b share from the first on, of those that each has."""
    differ = words[a] != words[b]
    same = np.where(differ.any(1), differ.argmax(1), words.shape[1])
    return np.minimum(same, np.minimum(known[a], known[b]))


def _matches(rows: dict[str, np.ndarray], length: int, side: str) -> np.ndarray:
    """What rows sorted by `side` share with their neighbours, as columns row, before, after.

    These are the matches of `length` words or more, and for each row the most words that it shares on `side` with
    any other row, where no match says so already.
    """
    at = np.arange(len(rows["doc"]))
    a, b = at[:-1], at[1:]
    after = _common(rows["right"], rows["n_right"], a, b)
    before = _common(rows["left"], rows["n_left"], a, b)
    other = (rows["seed"][a] == rows["seed"][b]) & ((rows["doc"][a] != rows["doc"][b]) | (rows["place"][a] != rows["place"][b]))
    long = other & (before + after >= length)
    found = [np.stack([row[long], before[long], after[long]]) for row in (a, b)]
    shared = after if side == "right" else before
    most, told = (np.maximum(np.append(s, 0), np.append(0, s)) for s in (shared * other, shared * long))
    more = np.flatnonzero((most > told) & (most + rows["n_left" if side == "right" else "n_right"] >= length))
    none = np.zeros(len(more), np.int64)
    found.append(np.stack([more, none, most[more]] if side == "right" else [more, most[more], none]))
    return np.concatenate(found, axis=1)


def _marked(lows: np.ndarray, highs: np.ndarray, n: int) -> np.ndarray:
    """Which of the numbers 0 to n-1 lie in any of the ranges from `lows` up to `highs`."""
    edges = np.bincount(np.clip(lows, 0, n), minlength=n + 1) - np.bincount(np.clip(highs, 0, n), minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def _windows(place: np.ndarray, before: np.ndarray, after: np.ndarray, length: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of a text with `n` windows that may occur elsewhere, each with the start and end of its passage.

    Windows inside a match are one passage with their neighbours. A window between the most words shared to
    the left and the most shared to the right stands for itself: two different texts may have shared these.
    """
    full = before + after >= length
    sure = _marked((place - before)[full], (place + after)[full] - length + 1, n)
    places, of = np.unique(place, return_inverse=True)
    left, right = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
    np.maximum.at(left, of, before)
    np.maximum.at(right, of, after)
    wide = left + right >= length
    at = np.flatnonzero(sure | _marked((places - left)[wide], (places + right)[wide] - length + 1, n))
    edges = np.flatnonzero(np.diff(sure, prepend=False, append=False))
    run = np.searchsorted(edges[::2], at, "right") - 1
    start, end = at.copy(), at + length
    inside = sure[at]
    start[inside], end[inside] = edges[::2][run[inside]], edges[1::2][run[inside]] + length - 1
    return at, start, end


def repeated_passages(docs: DataFrame, length: int = 50, seed: int = 10) -> DataFrame:
    """Passages of `length` words or more of `docs` (doc_id, text) that occur elsewhere, in any document.

    Words lie between ASCII white space. Returns a row per passage: doc_id, start and end (in words) and
    first_doc_id, the smallest id among the documents found to share `length` words of it, which may be its own. All copies
    are listed, the first one too. Passages that overlap or touch are one.

    Null texts and shorter ones have no passages. Rows without doc_id are left out; rows that repeat a
    doc_id count as one document; other columns are ignored; an empty table gives an empty result. Words
    are equal if their 32-bit hashes are.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    back = length - seed

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc, *minimisers(word_hashes((text.as_py() or b"").split()), length, seed))
                     for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))]
            yield pa.RecordBatch.from_pydict({
                "seed": np.concatenate([np.zeros(0, np.int64), *(h.view(np.int64) for _, _, h in found)]),
                "doc_id": np.repeat(np.array([doc for doc, _, _ in found], np.int64), [len(p) for _, p, _ in found]),
                "place": np.concatenate([np.zeros(0, np.int64), *(p for _, p, _ in found)]).astype(np.int32)})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The suffixes of each text, with the words after and before their place, as hashes."""
        for batch in batches:
            for doc, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                values = (word_hashes((text.as_py() or b"").split()) >> np.uint64(32)).astype(">u4")
                places = np.unique(places.values.to_numpy())
                places = places[places <= len(values) - seed]
                if not len(places):
                    continue
                seeds = window_hashes(word_hashes(text.as_py().split()), seed)[places].view(np.int64)
                right = values[np.minimum(places[:, None] + np.arange(length), len(values) - 1)]
                left = values[np.maximum(places[:, None] - 1 - np.arange(back), 0)]
                yield pa.RecordBatch.from_pydict({
                    "seed": seeds, "right": pa.array([r.tobytes() for r in right], pa.binary()),
                    "left": pa.array([r.tobytes() for r in left], pa.binary()), "doc_id": np.full(len(places), doc, np.int64),
                    "place": places.astype(np.int32), "n_right": np.minimum(length, len(values) - places).astype(np.int32),
                    "n_left": np.minimum(back, places).astype(np.int32)})

    def compare(side: str):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: pa.Table | None = None
            for batch in batches:
                for at in range(0, batch.num_rows, CHUNK):
                    table = pa.Table.from_batches([batch.slice(at, CHUNK)])
                    table = pa.concat_tables([held, table]) if held else table
                    held = table.slice(table.num_rows - 1)  # the next chunk's first neighbour
                    rows = {name: table.column(column).to_numpy() for name, column in (
                        ("seed", "seed"), ("doc", "doc_id"), ("place", "place"), ("n_right", "n_right"), ("n_left", "n_left"))}
                    for name, width in (("right", length), ("left", back)):
                        rows[name] = np.frombuffer(b"".join(table.column(name).to_pylist()), ">u4").reshape(-1, width)
                    row, before, after = _matches(rows, length, side)
                    yield pa.RecordBatch.from_pydict({"doc_id": rows["doc"][row], "place": rows["place"][row],
                                                      "before": before.astype(np.int32), "after": after.astype(np.int32)})
        return run

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hash of every window that may occur elsewhere. Its span: where its passage starts, how long that is, and
        in the last bit whether the text holds the window twice."""
        for batch in batches:
            for doc, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                hashes = window_hashes(word_hashes((text.as_py() or b"").split()), length).view(np.int64)
                at, start, end = _windows(*(c.to_numpy().astype(np.int64) for c in found.values.flatten()), length, len(hashes))
                _, of, count = np.unique(hashes[at], return_inverse=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({"hash": hashes[at], "doc_id": np.full(len(at), doc, np.int64),
                                                  "span": start << 32 | end - start << 1 | (count[of] > 1)})

    suffixes = materialize(docs.mapInArrow(select, "seed long, doc_id long, place int"), "suffixes")
    here = F.struct("doc_id", "place")
    shared = materialize(suffixes.groupBy("seed").agg(F.min(here).alias("a"), F.max(here).alias("b"))
                         .filter("a <> b").select("seed"), "shared-seeds")
    # Both sides are tables as written, so Spark can split the rows of a seed that is everywhere.
    wanted = suffixes.join(shared, "seed").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    # Both orders sort the same shuffled rows: the plans are equal up to there, so Spark shuffles once.
    dealt = (docs.join(wanted, "doc_id")
             .mapInArrow(cut, "seed long, right binary, left binary, doc_id long, place int, n_right int, n_left int")
             .repartition("seed"))
    by_right, by_left = (dealt.sortWithinPartitions("seed", *sides, "doc_id", "place")
                         .mapInArrow(compare(sides[0]), "doc_id long, place int, before int, after int")
                         for sides in (("right", "left"), ("left", "right")))
    matches = by_right.union(by_left).groupBy("doc_id").agg(F.collect_list(F.struct("place", "before", "after")).alias("matches"))
    held = materialize(docs.join(matches, "doc_id").mapInArrow(windows, "hash long, doc_id long, span long"), "passage-windows")
    # Both uses of the windows need the same columns dealt by the same key, so Spark shuffles them once.
    met = held.repartition("hash")
    first = (met.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max(F.col("span") % 2).alias("twice"))
             .filter("first <> last or twice = 1").select("hash", "first"))
    start = F.shiftright("span", 31)
    found = (met.join(first, "hash").groupBy("doc_id", F.shiftright("span", 1).alias("span")).agg(F.min("first").alias("first"))
             .select("doc_id", start.alias("start"), (start + F.col("span").bitwiseAND((1 << 31) - 1)).alias("end"), "first"))

    by_start = W.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(W.unboundedPreceding, -1))
    apart = found.withColumn("apart", F.when(F.col("start") <= reached, 0).otherwise(1))
    return (apart.withColumn("passage", F.sum("apart").over(by_start.rowsBetween(W.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first").alias("first_doc_id"))
            .drop("passage"))
