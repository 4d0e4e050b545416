"""The manifest's roots and proofs against a plain recomputation."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tradelens.llm import manifest as merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, id string, row string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def path(levels: list[list[str]], at: int) -> list[tuple[int, list[str]]]:
    """For each level: whether the node is a right one, and its siblings."""
    return [(at >> k & 1, level[(at >> k) ^ 1:][:1] if (at >> k) ^ 1 < len(level) else []) for k, level in enumerate(levels[:-1])]


def expected(docs: list[tuple]) -> dict:
    groups = {}
    for doc in sorted(docs, key=lambda d: (d[0] is not None, d[0], leaf(*d))):
        groups.setdefault(doc[2], []).append(doc)
    names = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    trees = {g: levels_of([leaf(*d) for d in groups[g]]) for g in names}
    top = levels_of([trees[g][-1][0] for g in names])
    found = {}
    for at, g in enumerate(names):
        for i, doc in enumerate(groups[g]):
            doc_id, text, lang, source, n_chars = doc
            tampered = zlib.crc32(str(doc_id).encode()) % 7 == 0 and doc_id is not None and n_chars is not None
            folded, proof = leaf(doc_id, text, lang, source, n_chars + 1) if tampered else leaf(*doc), ""
            for right, siblings in [*path(trees[g], i), *path(top, at)]:
                folded = digest(*siblings, folded) if right else digest(folded, *siblings)
                proof += "".join(siblings)
            found.setdefault(doc_id, []).append((leaf(*doc), trees[g][-1][0], top[-1][0], digest(proof), folded, not tampered))
    return found


@pytest.fixture
def check(spark):
    """Compares the verified rows with a recomputation; every seventh or so is tampered with."""
    def run(docs: list[tuple]):
        rows = spark.createDataFrame([(*d, "x", "y", "z") for d in docs], SCHEMA).repartition(3)
        fields = [F.col(c) for c in ("doc_id", "source", "lang")]
        changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, 1).otherwise(0)
        rows = rows.select("*", merkle.row_digest(*fields, F.col("n_chars"), F.col("text")).alias("digest"),
                           merkle.row_digest(*fields, F.col("n_chars") + changed, F.col("text")).alias("claimed"))
        got = {}
        for r in merkle.verify(rows, group="lang", order="doc_id").collect():
            got.setdefault(r.row.doc_id, []).append((*[bytes(d).hex() for d in (r.row.digest, r.subroot, r.root)], digest(bytes(r.proof).hex()),
                                                 bytes(r.folded_root).hex(), r.verified))
        assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected(docs).items()}
    return run


def test_proofs_of_uneven_groups(check):
    """Groups of one, of odd sizes and of several blocks; null and empty values; repeated rows."""
    odd = [(5000, None, "en", None, None), (5001, "", None, "web", 0), (5002, "é" * 50_000, "", "web", 1),
           (5003, "a", "fr", "web", 1), (5003, "a", "fr", "web", 1), (5003, "b", "fr", "web", 1), (None, "c", "fr", "web", 2)]
    check(odd + [(i, f"text {i}", "en", "web", i) for i in range(8000, 12_900)] + [(i, "x", "de", "web", 1) for i in range(800, 1056)])


@pytest.mark.parametrize("docs", [[], [(1, "only", "en", "web", 4)], [(i, "t", f"l{i % 300}", "web", i) for i in range(600)]],
                         ids=["none", "one", "many groups"])
def test_few_rows_and_many_groups(check, docs):
    check(docs)


def test_more_steps(spark, monkeypatch):
    """With small blocks the climb takes many steps and still ends at the root."""
    monkeypatch.setattr(merkle, "LEVELS", 1)
    monkeypatch.setattr(merkle, "BLOCK", 2)
    rows = [(i, "en", digest(str(i))) for i in range(21)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, h string").selectExpr("*", "unhex(h) digest").drop("h")
    built = merkle.build_manifest(frame, "lang", "doc_id")
    assert built.root.hex() == levels_of([r[2] for r in rows])[-1][0]
    assert {bytes(r.folded).hex() for r in merkle.climb(built, "digest").collect()} == {built.root.hex()}
