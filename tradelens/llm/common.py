"""Steps that several operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import wraps
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.session import scratch_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared working folder and read it back.

    Later steps then start from files that every executor can reach, so a lost executor costs
    no earlier work, and a frame that feeds several steps is computed once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_library(spark: SparkSession) -> None:
    """Let Python workers import this library from where the driver program found it."""
    root = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lean(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """`task`, a function of Arrow batches, giving unused memory back at its end: its worker lives on for other tasks."""
    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from task(batches)
        finally:
            import pyarrow as pa
            pa.default_memory_pool().release_unused()
    return run


def join_small(left: DataFrame, right: DataFrame, on, how: str, most_rows: int = 100_000) -> DataFrame:
    """Join `right`, a table already written, by broadcast if it is counted small, else by shuffle."""
    small = right.limit(most_rows + 1).count() <= most_rows
    return left.join(F.broadcast(right) if small else right, on, how)


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 linked by the pairs (a, b): the smallest node that each one reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _orders(edges: DataFrame) -> DataFrame:
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): columns node and root, its smallest reachable node.

    Nodes are compared as they are ordered by Spark. Each pass hangs every node's neighbours on
    their smallest one, first the larger neighbours, then the smaller; the number of passes grows
    with the logarithm of the longest chain. Links stay linear in number, and nothing is collected.
    A node without links has no row.
    """
    edges = materialize(_orders(edges), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _orders(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = materialize(_orders(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                                    .union(least.select("a", F.col("m").alias("b")))), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now


def batches_of(batches: Iterator, column: str, most: int) -> Iterator:
    """Arrow batches cut so that the texts or lists of `column` hold at most `most` bytes, or one row."""
    import pyarrow as pa
    for batch in batches:
        values = batch.column(column)
        sizes = np.frombuffer(pa.compute.binary_length(values).fill_null(0).cast(pa.int64()).to_numpy(
            zero_copy_only=False), np.int64) if not pa.types.is_list(values.type) else np.ones(len(values), np.int64)
        parts = np.cumsum(sizes) // most
        cuts = np.flatnonzero(np.diff(parts)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(values)]):
            if hi > lo:
                yield batch.slice(lo, hi - lo)
