"""Near-duplicate embeddings, found by searching a proximity graph.

Equal vectors count once. The others go into clusters that overlap, and large clusters are cut into
pairs of parts, so that a task holds a bounded number of vectors. Each task builds a graph over
its vectors; a vector's neighbours from all its clusters are put together, and a range search on
the graph finds the pairs, whose cosines are then computed in double precision. A sample of vectors is
compared with all others; while too few of their links were found, the search is repeated wider.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import components, local_roots, materialize
from tradelens.llm.vector_graph import build, search

#: Vectors of one group in a cluster of average size.
CLUSTER = 8192
#: Clusters that hold each vector and candidates that a search has in hand, from the first search to the widest.
SEARCHES = (3, 16), (3, 48), (6, 48), (12, 144)
#: Vectors from which the cluster centres are made, and vectors on which recall is measured.
SAMPLED, AUDITED = 20_000, 500


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows, in double precision and scaled to length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _centres(vectors: DataFrame, number: int) -> dict[int, np.ndarray]:
    """Up to `number` cluster centres for each length of vector, from a sample chosen by hash."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLED).select("vector").collect()
    centres = {}
    for size in {len(r.vector) for r in rows}:
        sample = _matrix(pa.array([r.vector for r in rows if len(r.vector) == size]))
        chosen = sample[:number].copy()
        for _ in range(8):
            nearest = (sample @ chosen.T).argmax(1)
            for c in range(len(chosen)):
                if (nearest == c).any():
                    mean = sample[nearest == c].mean(0)
                    chosen[c] = mean / max(np.linalg.norm(mean), 1e-12)
        centres[size] = chosen
    return centres


def _cells(vectors: DataFrame, number: int, overlap: int) -> DataFrame:
    """Each vector, placed in its `overlap` nearest clusters, once for every group that holds it: its `clusters`, and the group's cluster and parts."""
    if number == 1:
        placed = vectors.withColumn("clusters", F.array(F.lit(0)))
    else:
        centres = _centres(vectors, number)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = []
                for vector in batch.column("vector"):
                    row = _matrix(pa.array([vector.as_py()]))
                    near = row @ centres[row.shape[1]].T if row.shape[1] in centres else np.zeros((1, 1))
                    lists.append(np.argsort(-near[0])[:overlap].tolist())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32()))],
                                                 names=[*batch.schema.names, "clusters"])

        placed = vectors.mapInArrow(place, "id long, label string, copies long, vector array<float>, clusters array<int>")
    placed = placed.select("*", F.explode("clusters").alias("cluster"), F.size("vector").alias("size"))
    cluster = ["label", "size", "cluster"]
    parts = placed.groupBy(*cluster).agg(F.ceil(F.count("*") / (2 * CLUSTER)).alias("parts"))
    placed = placed.join(parts, cluster).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return placed.select("*", other.alias("other")).select(
        F.concat_ws("/", *cluster, F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
        "id", "copies", "vector", "clusters", "cluster", "part", (F.col("parts") > 1).alias("cut"))


def _link_cells(cells: DataFrame, graph: DataFrame, least: float, beam: int) -> DataFrame:
    """For each vector of each group: how many others it links to there, and the smallest it reaches."""
    def link(table: pa.Table) -> pa.Table:
        ids, vectors = table.column("id").to_numpy(), _matrix(table.column("vector"))
        order = np.argsort(ids)
        lists = table.column("neighbours").to_pylist()
        adjacency = np.full((len(ids), max(map(len, lists)) or 1), -1, np.int64)
        for i, neighbours in enumerate(lists):
            at = np.searchsorted(ids, neighbours, sorter=order) if neighbours else np.zeros(0, np.int64)
            at = order[np.minimum(at, len(ids) - 1)]
            at = at[ids[at] == np.array(neighbours, np.int64)]
            adjacency[i, :len(at)] = at
        a, b = search(vectors.astype(np.float32), adjacency, least, beam)
        a, b = np.divmod(np.unique(np.minimum(a, b) * len(ids) + np.maximum(a, b)), len(ids))
        # A pair that lies in several groups counts in one: that of its first common cluster, for its parts.
        lists = [*map(sorted, table.column("clusters").to_pylist())]
        clusters = np.array([c + [-1] * (max(map(len, lists)) - len(c)) for c in lists])
        here, part = table.column("cluster")[0].as_py(), table.column("part").to_numpy()
        common = (clusters[a][:, :, None] == clusters[b][:, None, :]) & (clusters[a][:, :, None] >= 0)
        first = np.where(common, clusters[a][:, :, None], np.iinfo(np.int64).max).min((1, 2)) == here
        parts = set(part.tolist())
        own = first & ((part[a] != part[b]) | (len(parts) == 1))
        a, b = a[own], b[own]
        close = np.concatenate([np.zeros(0, bool), *(
            np.einsum("ij,ij->i", vectors[a[k:k + 100_000]], vectors[b[k:k + 100_000]]) >= least
            for k in range(0, len(a), 100_000))])
        a, b = a[close], b[close]
        copies = table.column("copies").to_numpy()
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        root = ids[order][local_roots(rank[a], rank[b], len(ids))][rank]
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "root": root[some]})

    return cells.join(graph, "id").groupBy("cell").applyInArrow(link, "id long, links long, root long")


def _recall(vectors: DataFrame, found: DataFrame, least: float) -> float:
    """The share of the true links of a sample of vectors, compared with all vectors, that were found."""
    sample = vectors.orderBy(F.xxhash64("id", F.lit("audit")), "id").limit(AUDITED).collect()
    groups: dict[tuple, list] = {}
    for r in sample:
        groups.setdefault((r.label, len(r.vector)), []).append(r)
    queries = {key: (np.array([r.id for r in rows]), _matrix(pa.array([r.vector for r in rows]))) for key, rows in groups.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = list(zip(table.column("label").to_pylist(), pa.compute.list_value_length(table.column("vector")).to_pylist()))
            total: dict[int, int] = {}
            for key in set(keys) & set(queries):
                rows = table.take([i for i, k in enumerate(keys) if k == key])
                ids, wanted = queries[key]
                close = wanted @ _matrix(rows.column("vector")).T >= least
                close &= ids[:, None] != rows.column("id").to_numpy()[None, :]
                total |= dict(zip(ids.tolist(), (close @ rows.column("copies").to_numpy()).tolist()))
            yield pa.RecordBatch.from_pydict({"id": pa.array(list(total), pa.int64()), "n": pa.array(list(total.values()), pa.int64())})

    true = vectors.mapInArrow(compare, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    row = true.join(found, "id", "left").agg(F.sum("n"), F.sum(F.least(F.coalesce("links", F.lit(0)), "n"))).first()
    return (row[1] or 0) / row[0] if row[0] else 1.0


def link_similar_vectors(vectors: DataFrame, least_cosine: float = 0.93, least_recall: float = 0.95) -> DataFrame:
    """Link vectors of `vectors` (vec_id, embedding, label) with equal labels and a cosine of `least_cosine` or more.

    Returns a row per vector: vec_id, n_links (vectors it is linked to directly), component_id (the
    smallest vec_id that links lead to) and kept (whether it is that one). No link is below the
    bound. The search is repeated, wider each time and at last with vectors in more clusters, until
    `least_recall` of a sample's links are found; if the widest one finds fewer, this raises a RuntimeError.

    Vectors that are null or zero, hold null or non-finite components or have no label link with nothing,
    nor do vectors of different lengths. Rows without vec_id are left out; rows that repeat a vec_id
    count as different vectors; other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.filter("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"),
                                                       F.col("label").cast("string"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    valid = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = materialize(rows.filter(valid).groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                           .select("id", "label", "copies", "vector"), "distinct-vectors")
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0

    def connect(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        adjacency = build(_matrix(table.column("vector")).astype(np.float32))
        return pa.table({"id": ids, "neighbours": pa.array([ids[a[a >= 0]] for a in adjacency], pa.list_(pa.int64()))})

    placed = 0
    for overlap, beam in SEARCHES:
        if overlap != placed:
            cells = materialize(_cells(distinct, -(-most // CLUSTER) or 1, overlap), "vector-groups")
            graph = materialize(cells.groupBy("cell").applyInArrow(connect, "id long, neighbours array<long>").groupBy("id").agg(
                F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")), "vector-graph")
            placed = overlap
        links = materialize(_link_cells(cells, graph, least_cosine, beam), "vector-links")
        counts = links.groupBy("id").agg(F.sum("links").alias("links"))
        recall = _recall(distinct, counts, least_cosine)
        if recall >= least_recall:
            break
    else:
        raise RuntimeError(f"only {recall:.3f} of a sample's links were found, less than {least_recall}")
    roots = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = (distinct.join(counts, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(groups, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
