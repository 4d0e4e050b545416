"""The turns that conversations share from their start, as one tree: what a prefix cache would save.

Distinct conversations are put in order, so that those with a common opening lie together, and cut into
shards. Each shard becomes a double-array trie: a node is a slot, its child by turn t lies at BASE + t, and
CHECK names the slot that a child belongs to. All sums over a subtree are sums over the conversations below it,
so nodes that several shards share are merged by a plain aggregate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import materialize, shuffle_partitions

#: Turns in one trie, but for a longer conversation, which gets one of its own.
SHARD_TURNS = 100_000
#: Conversations whose ids differ only in their last bits are listed together: at most 1024 of them.
LIST_BITS = 10
#: Bytes of a turn's digest.
DIGEST = 16
#: Free slots that are tried for a node's children before they are put behind all others.
TRIES = 64

NODES = "id binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


class DoubleArray:
    """BASE and CHECK over dense labels; slot 0 is the root."""

    def __init__(self, size: int):
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.check[0] = 0
        self.full = 1  # there is no free slot before this one
        self.end = 1

    def _reserve(self, size: int) -> None:
        if size > len(self.base):
            more = max(size, 2 * len(self.base)) - len(self.base)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _fit(self, labels: np.ndarray) -> int:
        """A slot for the first of `labels` such that the others' slots are free too."""
        shape = labels - labels[0]
        self._reserve(self.end + TRIES + int(shape[-1]) + 1)
        near = self.full + np.flatnonzero(self.check[self.full:self.full + 16 * TRIES] < 0)[:TRIES]
        return next((int(f) for f in near if f <= self.end and (self.check[f + shape] < 0).all()), self.end)

    def add(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Give each of the slots `parents` its children by `labels`; both are sorted by parent and label."""
        first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        last = np.r_[first[1:], len(parents)]
        for lo, hi in zip(first[last - first > 1], last[last - first > 1]):
            at = self._fit(labels[lo:hi])
            self.base[parents[lo]] = at - labels[lo]
            self.check[at + labels[lo:hi] - labels[lo]] = parents[lo]
            self.end = max(self.end, int(at + labels[hi - 1] - labels[lo]) + 1)
        single = first[last - first == 1]
        if len(single):
            self._reserve(self.end + len(single))
            free = self.full + np.flatnonzero(self.check[self.full:self.end + len(single)] < 0)[:len(single)]
            self.base[parents[single]] = free - labels[single]
            self.check[free] = parents[single]
            self.full, self.end = int(free[-1]) + 1, max(self.end, int(free[-1]) + 1)

    def follow(self, slots: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The children of `slots` by `labels`, -1 where there is none."""
        to = self.base[slots] + labels
        inside = (to > 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == slots), to, -1)


def _dense(turns: np.ndarray) -> np.ndarray:
    """Numbers from 0 for digests given as rows of two integers."""
    order = np.lexsort((turns[:, 1], turns[:, 0]))
    new = (turns[order][1:] != turns[order][:-1]).any(axis=1)
    ids = np.empty(len(turns), np.int64)
    ids[order] = np.r_[0, np.cumsum(new)][:len(turns)]
    return ids


def _sums(groups: np.ndarray, n: int, *values: np.ndarray) -> list[np.ndarray]:
    sums = [np.zeros(n, np.int64) for _ in values]
    for total, value in zip(sums, values):
        np.add.at(total, groups, value)
    return sums


def _nodes(rows: dict[str, np.ndarray]) -> Iterator[dict]:
    """The nodes of one shard, level by level, with what the shard's conversations add to each."""
    lengths = np.array([len(p) // DIGEST for p in rows["path"]])
    path = b"".join(rows["path"])
    turns = _dense(np.frombuffer(path, np.int64).reshape(-1, 2))
    start = np.r_[0, np.cumsum(lengths)]
    chars = np.r_[0, np.cumsum(np.concatenate([*rows["sizes"], np.zeros(0, np.int64)]).astype(np.int64))]
    here, all_chars = np.arange(len(lengths)), chars[start[1:]]
    trie, slots, node = DoubleArray(len(turns) + 2), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    digests, parents, depth = [hashlib.md5()], [None], 0
    while len(here):
        at, common = start[here], rows["common"][here]
        below = all_chars[here] - chars[at + max(depth - 1, 0)]
        unseen = all_chars[here] - chars[at + np.maximum(depth - 1, common)]
        n_convs, saved, leaves, children = _sums(
            node, len(digests), rows["n"][here], rows["n"][here] * below - unseen, rows["leaf"][here],
            (common <= depth) & (lengths[here] > depth))
        first = np.full(len(digests), np.iinfo(np.int64).max)
        np.minimum.at(first, node, rows["conv_id"][here])
        ids = [d.digest() for d in digests]
        yield {"id": ids, "parent": parents, "depth": np.full(len(ids), depth), "conv_id": first, "n_convs": n_convs,
               "n_children": children, "n_leaves": leaves, "saved_tokens": saved}

        longer = lengths[here] > depth
        here, node = here[longer], node[longer]
        if not len(here):
            break
        turn = turns[start[here] + depth]
        _, one, node_below = np.unique(node * (len(turns) + 1) + turn, return_index=True, return_inverse=True)
        by_slot = one[np.lexsort((turn[one], slots[here][one]))]
        trie.add(slots[here][by_slot], turn[by_slot])
        slots[here] = trie.follow(slots[here], turn)
        below_digests = []
        for parent, row in zip(node[one], here[one]):
            digest = digests[parent].copy()
            digest.update(path[(start[row] + depth) * DIGEST:(start[row] + depth + 1) * DIGEST])
            below_digests.append(digest)
        digests, parents, node, depth = below_digests, [ids[p] for p in node[one]], node_below, depth + 1


def _tries(batches: Iterator) -> Iterator:
    """Arrow batches of conversations to batches of nodes, one trie for every SHARD_TURNS turns or so."""
    import pyarrow as pa
    from pyarrow.compute import binary_length

    def flush(parts: list) -> Iterator:
        table = pa.Table.from_batches(parts)
        rows = {c: table.column(c).to_numpy() for c in ("conv_id", "n", "common")}
        rows |= {"leaf": table.column("leaf").to_numpy().astype(np.int64), "path": table.column("path").to_pylist(),
                 "sizes": [np.asarray(s, np.int64) for s in table.column("sizes").to_pylist()]}
        for level in _nodes(rows):
            yield pa.RecordBatch.from_arrays(
                [pa.array(level[c], pa.binary() if c in ("id", "parent") else pa.int64()) for c in level], list(level))

    held, turns = [], 0
    for batch in batches:
        sizes = np.cumsum(binary_length(batch.column("path")).to_numpy() // DIGEST)
        cuts = np.flatnonzero(np.diff((turns + sizes) // SHARD_TURNS, prepend=0))
        for i, (lo, hi) in enumerate(zip([0, *cuts], [*cuts, len(sizes)])):
            if i and held:
                yield from flush(held)
                held = []
            if hi > lo:
                held.append(batch.slice(lo, hi - lo))
        turns = (turns + int(sizes[-1])) % SHARD_TURNS if len(sizes) else turns
    if held:
        yield from flush(held)


def _compare(batches: Iterator) -> Iterator:
    """For sorted paths: `common`, the turns shared with the path before, and `leaf`, if the next one adds none to it.

    Both are only tightened, so rows whose neighbours were not at hand can be compared again. `edge` marks those.
    """
    import pyarrow as pa

    def done(rows, common, leaf, edges):
        own = rows.column("common").to_numpy(), rows.column("leaf").to_numpy(zero_copy_only=False)
        values = {"common": pa.array(np.maximum(own[0], common)), "leaf": pa.array(own[1] & leaf), "edge": pa.array(edges)}
        return pa.RecordBatch.from_arrays([values.get(c, rows.column(c) if c not in values else None) for c in rows.schema.names], rows.schema.names)

    before, held = None, None  # the path before the held row, and that row
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
        paths = rows.column("path").to_pylist()
        common = np.array([_shared(a, b) for a, b in zip([before or b"", *paths], paths)], np.int64)
        leaf = np.array([not b.startswith(a) for a, b in zip(paths, paths[1:])] + [True])
        edges = np.zeros(len(paths), bool)
        edges[0] = before is None
        if len(paths) > 1:
            yield done(rows.slice(0, len(paths) - 1), common[:-1], leaf[:-1], edges[:-1])
            before = paths[-2]
        held = rows.slice(len(paths) - 1)
    if held:
        common = np.array([_shared(before or b"", held.column("path")[0].as_py())], np.int64)
        yield done(held, common, np.array([True]), np.array([True]))


def _shared(a: bytes, b: bytes) -> int:
    """How many whole digests `a` and `b` have in common from their start."""
    if b.startswith(a):
        return len(a) // DIGEST
    n = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differ.argmax() if differ.any() else n) // DIGEST


def _hash_lists(batches: Iterator) -> Iterator:
    """SHA-256 of each id's lists in stream order, joined by commas; only the digest in work is held."""
    import pyarrow as pa
    current, digest = None, None
    for batch in batches:
        ids, hashes = [], []
        for key, text in zip(batch.column("id").to_pylist(), batch.column("listed").to_pylist()):
            if key != current:
                if digest:
                    ids.append(current)
                    hashes.append(digest.hexdigest())
                current, digest = key, hashlib.sha256(text.encode())
            else:
                digest.update(f",{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(hashes, pa.string())], ["id", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["id", "ends_sha256"])


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of all openings of conversations: a row for each distinct sequence of first turns.

    turns: conv_id, turn, role, text. conversations: conv_id of all of them, also of those without turns. Returns
    conv_id (the smallest that begins so), depth (turns), parent_conv_id (null for the root, the empty opening),
    n_convs, n_children, n_leaves (nodes without children below, or the node itself), saved_tokens (characters of
    the subtree's turns that are stored once and not again for each conversation) and ends_sha256 (of the ids of
    the conversations that end here, ascending).

    Turns are ordered by `turn`, null first; those that tie, by a digest of their content. A null role or text
    counts as empty. Repeated rows are turns of their own. Rows without conv_id are left out, other columns
    ignored; without conversations there is no row. The digests of one conversation's turns, 16 bytes each,
    must fit in a task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    known = turns.filter("conv_id is not null").select("conv_id", F.struct(
        "turn", digest.alias("digest"), F.length(text).cast("long").alias("size")).alias("t"))
    every = conversations.filter("conv_id is not null").select("conv_id", F.lit(None).cast(known.schema["t"].dataType).alias("t"))
    paths = materialize(known.union(every).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes")), "paths")

    distinct = paths.groupBy("path").agg(F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    distinct = distinct.withColumns({"common": F.lit(0).cast("long"), "leaf": F.lit(True), "edge": F.lit(False)})
    ordered = distinct.repartitionByRange(shuffle_partitions(turns), "path").sortWithinPartitions("path")
    ordered = materialize(ordered.mapInArrow(_compare, distinct.schema), "ordered-paths")
    # two rows for each partition at most, so one task can compare them
    edges = ordered.filter("edge").repartition(1).sortWithinPartitions("path").mapInArrow(_compare, distinct.schema)
    merged = ordered.filter("not edge").union(edges).mapInArrow(_tries, NODES).groupBy("id").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    nodes = materialize(merged, "nodes")

    lists = paths.groupBy(F.unhex(F.md5("path")).alias("id"), F.shiftright("conv_id", LIST_BITS).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("listed"))
    ends = lists.repartition("id").sortWithinPartitions("id", "part").mapInArrow(_hash_lists, "id binary, ends_sha256 string")
    above = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(materialize(ends, "ends"), "id", "left").join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
