"""Packing, archives, embeddings, toxicity and token totals on small made-up inputs."""

from __future__ import annotations

import random
import shutil
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import similar_vectors
from tradelens.llm.jobs import token_totals
from tradelens.llm.packing import pack
from tradelens.llm.similar_vectors import link_similar_vectors
from tradelens.llm.token_totals import apply_changes, totals
from tradelens.llm.tokens import default_tokenizer, word_encoder
from tradelens.llm.toxicity import score, segments, train
from tradelens.llm.web_archive import capture_histories, merge_runs, read_archive, write_archive
from tradelens.session import scratch_path

ODD = ["don't  it's'll 12345", "Σας ΟΔΟΣ. İI é ́x", "a\x1cb\tc\xa0d", "<|endoftext|> hi", "你好 世界", "", " ", "x" * 5000, "½² ªº Ǆ"]

from small_documents import docs


def plain_ids(text: str) -> list[int]:
    from tokenizers import Tokenizer
    return Tokenizer.from_file(default_tokenizer()).encode(text, add_special_tokens=False).ids


def test_ids_by_word_equal_those_of_the_whole_text():
    for text, ids in zip(ODD, word_encoder(default_tokenizer()).encode(ODD)):
        assert np.frombuffer(ids, "<u4").tolist() == plain_ids(text)


def test_packed_pieces_make_up_every_document(docs):
    rng = random.Random(1)
    texts = {i: " ".join(rng.choice(["sun", "moon", "tide"]) for _ in range(rng.choice([0, 3, 90, 700, 2500]))) for i in range(60)}
    texts |= {100 + i: text for i, text in enumerate(ODD)} | {200: None}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in pack(docs(texts), length=512).collect():
        assert r.length == len(r.ids) // 4
        by_doc[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc, text in texts.items():
        want = np.array([*plain_ids(text or ""), 1], "<u4").tobytes()
        assert b"".join(ids for _, ids, _ in sorted(by_doc[doc])) == want
        assert {n for _, _, n in by_doc[doc]} == {len(want) // 4}
    for pieces in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 512
    total = sum(n for pieces in by_sequence.values() for _, n in pieces)
    assert len(by_sequence) <= total / 512 * 1.02 + 1
    assert pack(docs({1: "a"}).filter("doc_id > 1")).count() == 0


def test_archive_round_trip(spark, docs):
    big = "x\r\n\r\nWARC/1.1\r\n" * 100 + "é\r\n"
    pages = {1: ("http://www.a.com/x", big), 2: ("http://b.org/é", big), 3: ("https://a.com:80/", big), 4: (None, None),
             5: ("http://a.com/ z\r\nq", "short"), 6: ("u", "short"), 7: ("http://www.a.com/x", "\r\n\r\n")}
    rows = [(i, *page, "clash") for i, page in pages.items()] + [(7, *pages[7], "clash"), (None, "k", "v", "clash")]
    path = scratch_path(spark, "archive-test")
    archive = write_archive(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), path)
    records = read_archive(spark, path, archive)
    for r in records.collect():
        payload = (pages[r.page_id][1] or "").encode()
        assert r.payload_bytes == len(payload)
        assert (r.record_type, r.refers_to) == (("revisit", 3) if r.page_id in (1, 2) else ("response", None))
        assert r.payload is None if r.page_id in (1, 2) else bytes(r.payload) == payload
    order = [(r.url_key, r.crawled_at, r.page_id) for r in capture_histories(records).collect()]
    assert len(order) == 8 and order == sorted(order)


def test_loser_tree_merges_runs():
    rng = random.Random(2)
    for k in range(9):
        runs = [sorted((rng.randrange(20),) for _ in range(rng.randrange(1, 9))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


@pytest.mark.parametrize("cluster", [8192, 40])
def test_similar_vectors(spark, docs, monkeypatch, cluster):
    monkeypatch.setattr(similar_vectors, "CLUSTER", cluster)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + rng.normal(size=16) * (0.12 if i % 3 else 0.5)).astype(np.float32).tolist(), i % 2) for i in range(400)]
    rows += [(500, rows[0][1], 0), (501, [2 * x for x in rows[0][1]], 0), (502, rows[0][1], None), (503, None, 0), (504, [0.0] * 16, 0),
             (505, [float("nan")] * 16, 0), (506, [None] * 16, 0), (507, [1.0, 2.0], 0)]
    good = [r for r in rows if r[0] not in range(502, 508)]
    unit = np.array([r[1] for r in good], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array([r[2] for r in good])[:, None] == np.array([r[2] for r in good])[None, :])
    np.fill_diagonal(linked, False)
    want = {r[0]: int(n) for r, n in zip(good, linked.sum(1))}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in link_similar_vectors(table).collect()}
    assert len(got) == len(rows)
    assert all(got[i].n_links <= want.get(i, 0) for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.9 * sum(want.values()) > 0
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert got[500].component_id == got[501].component_id == got[0].component_id
    assert link_similar_vectors(table.filter("vec_id < 0")).count() == 0


def test_a_poor_graph_is_never_passed_over_in_silence(spark, docs, monkeypatch):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + rng.normal(size=16) * 0.05).tolist(), 0) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    monkeypatch.setattr(similar_vectors, "build", lambda vectors: np.full((len(vectors), 1), -1))  # no edges at all
    with pytest.raises(RuntimeError, match="links were found"):
        link_similar_vectors(table)


def test_segments_are_the_best_ones():
    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.choice([-1.0, -1.0, 2.5]) for _ in range(rng.randrange(1, 25))]
        found = segments([(i, s) for i, s in enumerate(scores) if s > 0], 1.0)
        best = max(sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1))
        assert max((s for *_, s in found), default=0) == pytest.approx(best)
        assert all(s == pytest.approx(sum(scores[a:b])) for a, b, s in found)
        assert all(b <= c for (_, b, _), (c, _, _) in zip(found, found[1:]))


def test_toxic_texts_score_higher(spark, docs):
    # Made-up sentences; the insult is a mild one.
    rng = random.Random(6)
    texts = {i: " ".join([*(rng.choice(["river", "stone", "cloud", "field", "house"]) + rng.choice("abcdef") for _ in range(40)),
                          *(["blockhead"] if i % 5 == 0 else [])]) for i in range(600)} | {700: None, 701: ""}
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    table = docs(texts)
    got = {r.doc_id: r for r in score(table, train(table, labels)).collect()}
    assert all((got[i].score >= 0.3) == (i % 5 == 0) for i in range(300, 600))
    assert all(0 <= r.score <= 1 for r in got.values()) and not got[700].passages
    assert [texts[300].split()[p.start] for p in got[300].passages] == ["blockhead"]
    untrained = train(table, labels.filter("doc_id < 0"))
    assert score(table, untrained).filter("score >= 0.3").count() == 0


def test_totals_follow_changes_and_repeats_change_nothing(spark, docs):
    store = scratch_path(spark, "totals-test")
    texts = {1: "a b c", 2: "d", 3: None, 4: "e f"}

    def sums():
        return {(r.documents, r.tokens) for r in totals(spark, store).collect()}

    assert sums() == set()
    for _ in range(2):
        apply_changes(spark, store, 1, written=docs(texts, more=[(1, "a b c"), (None, "x")]))
        assert sums() == {(4, 6)}
    for _ in range(2):
        apply_changes(spark, store, 2, written=docs({2: "d d d", 5: "g"}), deleted=docs({1: "", 9: ""}))
        assert sums() == {(4, 6)}  # less a b c, plus two more d and a g
    apply_changes(spark, store, 3, deleted=docs(dict.fromkeys([2, 3, 4, 5], "")))
    assert sums() == set()


def test_deleted_documents_leave_the_counts_of_every_tokenizer(spark, docs, scratch):
    store, other = scratch_path(spark, "totals-test"), f"{scratch}/other.json"
    shutil.copy(default_tokenizer(), other)
    apply_changes(spark, store, 1, written=docs({1: "a b", 2: "c"}))
    apply_changes(spark, store, 2, written=docs({1: "a b", 2: "c"}), tokenizer=other)
    apply_changes(spark, store, 3, written=docs({2: "c d e"}))
    got = {r.tokenizer.split("@")[0]: (r.documents, r.tokens) for r in totals(spark, store).collect()}
    assert got == {"word_bpe_49k": (2, 5), "other": (2, 3)}
    apply_changes(spark, store, 4, deleted=docs({1: "", 2: ""}))
    assert totals(spark, store).count() == 0


def test_totals_of_a_table_cover_its_copies(spark, docs, scratch):
    rows = docs({1: "a b", 2: "a b", 3: "c", 4: None, 5: "a b"}, more=[(3, "a b")])
    rows.withColumn("source", F.when(F.col("doc_id") == 5, "copies").otherwise("web")).write.parquet(f"{scratch}/documents.parquet")
    assert {(r.source, r.documents, r.tokens) for r in token_totals(spark, scratch).collect()} == {("web", 4, 6), ("copies", 1, 2)}
