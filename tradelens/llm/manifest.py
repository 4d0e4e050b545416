"""A Merkle manifest of a dataset: one digest for all rows, one for each group, and a proof for every row.

Rows are the leaves of a binary tree of SHA-256 digests for each group; the groups' roots are the leaves of
one more tree. Levels are built in blocks of 4096 nodes. Each node is stored as a row with its siblings up to
the top of its block, and that top is its parent. A recursive query then climbs from all leaves to the root
at once, twelve levels a step, and so proves or refutes every row.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tradelens.llm.common import join_small, materialize, shuffle_partitions

#: Levels that one block spans, and the most nodes at its foot.
LEVELS = 12
BLOCK = 2 ** LEVELS

#: The digest that follows from `{below}` and the siblings of a node, nearest first; a missing sibling is null.
FOLD = """aggregate(n.siblings, named_struct('digest', {below}, 'slot', n.slot), (below, sibling) -> named_struct(
    'digest', unhex(sha2(lower(hex(CASE WHEN sibling IS NULL THEN below.digest
                                        WHEN below.slot % 2 = 0 THEN concat(below.digest, sibling)
                                        ELSE concat(sibling, below.digest) END)), 256)),
    'slot', shiftright(below.slot, 1)), top -> top.digest)"""

#: Each step folds the siblings up to the parent into a row's digest and appends them to its proof. The siblings
#: in a leaf's own block are in its row already.
CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT id, parent AS node, {FOLD.format(below="claimed")} AS folded, X'' AS proof FROM {{leaves}} n
    UNION ALL
    SELECT {{hint}} c.id, n.parent, {FOLD.format(below="c.folded")},
           aggregate(n.siblings, c.proof, (found, sibling) -> concat(found, coalesce(sibling, X'')))
    FROM climb c JOIN {{nodes}} n ON c.node = n.node
)
SELECT id, node, folded, proof FROM climb
"""


class Manifest(NamedTuple):
    """A built manifest, its digests binary.

    leaves: each row (`row`) with its id, tree (the group), slot, siblings and parent. nodes: node, slot, siblings and
    parent of all nodes above. subroots: tree and subroot. root_node and root: the top; None for an empty dataset.
    """

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root_node: tuple | None
    root: bytes | None


def row_digest(*columns: Column) -> Column:
    """SHA-256 of `columns`: each as its length in bytes, a colon and its text, or as a dash for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def as_hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _node(tree: Column, step: int, place: Column) -> Column:
    return F.struct(tree.alias("tree"), F.lit(step).alias("step"), place.cast("long").alias("place"))


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` with a unique `id`, their `place` in their tree by `order`, from 0, and `n`, the tree's rows."""
    dealt = rows.repartitionByRange(shuffle_partitions(rows), "tree", *order).sortWithinPartitions("tree", *order)
    rows = materialize(dealt.withColumns({"part": F.spark_partition_id(), "id": F.monotonically_increasing_id()}), "leaves")
    tree = W.partitionBy("tree")
    runs = rows.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("size")).select(
        "tree", "part", (F.sum("size").over(tree.orderBy("part")) - F.col("size") - F.col("first")).alias("shift"),
        F.sum("size").over(tree).alias("n"))
    return join_small(rows, materialize(runs, "runs"), ["tree", "part"], "inner").withColumn(
        "place", F.col("id") + F.col("shift")).drop("part", "shift")


def _parents(nodes: Column) -> Column:
    """The digests of every two consecutive `nodes`, and of a last single one."""
    return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2)), lambda i: F.unhex(F.sha2(as_hex(
        F.concat(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(b"").cast("binary")))), 256)))


def _with_siblings(levels: Column) -> Column:
    """A block's `members` with their slot, their siblings up to the block's top, and at slot 0 that top's digest."""
    below = F.slice(levels, F.lit(1), F.size(levels) - 1)
    return F.transform("members", lambda m, slot: F.struct(
        m.node.alias("node"), m.row.alias("row"), slot.alias("slot"),
        F.transform(below, lambda level, up: F.get(level, F.call_function("shiftright", slot, up).bitwiseXOR(F.lit(1)))).alias("siblings"),
        F.when(slot == 0, F.element_at(levels, -1)[0]).alias("top")))


def _build(rows: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The node rows of each step up from `rows` (node, tree, place, n, digest, row), and the top of each tree."""
    stored, tops = [], []
    while not stored or (rows.agg(F.max("n")).first()[0] or 0) > 1:
        height = F.when(F.col("n") == 1, 0).when(F.col("n") > BLOCK, LEVELS).otherwise(F.length(F.bin(F.col("n") - 1)))
        blocks = rows.filter(F.col("n") > (1 if stored else 0)).groupBy("tree", "n", F.floor(F.col("place") / BLOCK).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest", "node", "row"))).alias("members"))
        members = F.reduce(F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), height), F.array("members.digest"),
                           lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))), _with_siblings)
        nodes = materialize(blocks.select("tree", "n", "block", F.explode(members).alias("member")).select(
            "tree", "member.*", _node(F.col("tree"), len(stored) + 1, F.col("block")).alias("parent"), F.ceil(F.col("n") / BLOCK).alias("n")), "nodes")
        stored.append(nodes.drop("n", "top"))
        rows = nodes.filter("slot = 0").select("tree", F.col("parent").alias("node"), "parent.place", "n", F.col("top").alias("digest"), "row")
        tops.append(rows.filter("n = 1"))
    return stored, reduce(DataFrame.union, tops).select("tree", "node", "digest")


def build_manifest(rows: DataFrame, group: str, order: str) -> Manifest:
    """The manifest of `rows`, whose column `digest` holds each row's digest.

    Leaves ascend by `order`, groups by the text of `group`; nulls come first and are a group of their own. Rows
    that tie in `order` follow their digests; repeated rows are leaves of their own.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _ranked(rows.select(tree.alias("tree"), F.col(order).alias("key"), "digest", F.struct(*rows.columns).alias("row")), "key", "digest")
    (leaves, *lower), tops = _build(leaves.withColumns({"node": _node(F.col("tree"), 0, F.col("place")), "row": F.struct("id", "row")}))
    subroots = materialize(tops, "subroots")
    upper, root = _build(_ranked(subroots.select(F.lit("all").alias("tree"), F.col("tree").alias("name"), "node", "digest"), "name")
                         .withColumn("row", F.lit(None).cast("int")))
    top = root.select("node", "digest").first()
    nodes = reduce(DataFrame.union, [n.select("node", "slot", "siblings", "parent") for n in (*lower, *upper)])
    return Manifest(leaves.select("tree", "slot", "siblings", "parent", "row.*"), materialize(nodes, "upper-nodes"),
                    subroots.select("tree", F.col("digest").alias("subroot")), top and tuple(top.node), top and bytes(top.digest))


def climb(manifest: Manifest, claimed: str, most_broadcast: int = 100_000) -> DataFrame:
    """Fold the digest in the rows' column `claimed` with each leaf's siblings, up to the root.

    Returns id, folded (the root that follows from the claim) and proof (the siblings above the leaf's block, one
    after the other). A row is what the manifest says if `folded` is the manifest's root. Up to `most_broadcast`
    upper nodes are broadcast; there is one for every 4096 rows.
    """
    spark = manifest.leaves.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        few = manifest.nodes.limit(most_broadcast + 1).count() <= most_broadcast
        rows = spark.sql(CLIMB.replace("{hint}", "/*+ BROADCAST(n) */" if few else ""), nodes=manifest.nodes,
                         leaves=manifest.leaves.select("id", "slot", "siblings", "parent", F.col(f"row.{claimed}").alias("claimed")))
        tree, step, place = manifest.root_node or (None, None, None)
        top = (F.col("node.tree") == F.lit(tree)) & (F.col("node.step") == F.lit(step)) & (F.col("node.place") == F.lit(place))
        return materialize(rows.filter(top).select("id", "folded", "proof"), "proofs")
    finally:
        spark.conf.set(limit, before)


def verify(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Hold `rows` against a manifest of themselves: `digest` is what was listed, `claimed` what a row is now.

    Returns row (its columns), subroot (of its group), root, proof (the siblings up to the root), folded_root (that
    follows from the claim) and verified. The three digests and the proof are binary. Without rows there is no result.
    """
    manifest = build_manifest(rows, group, order)
    proofs = climb(manifest, "claimed").withColumnRenamed("folded", "folded_root")
    nearest = F.aggregate("siblings", F.lit(b"").cast("binary"), lambda found, sibling: F.concat(found, F.coalesce(sibling, F.lit(b""))))
    leaves = join_small(manifest.leaves, manifest.subroots, "tree", "inner").select("id", "row", "subroot", nearest.alias("nearest"))
    return leaves.join(proofs, "id").select(
        "row", "subroot", F.lit(manifest.root).cast("binary").alias("root"), F.concat("nearest", "proof").alias("proof"), "folded_root",
        F.col("folded_root").eqNullSafe(F.lit(manifest.root)).alias("verified"))
