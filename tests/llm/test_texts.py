"""Corpus operators on texts, against brute force on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tradelens.llm.contamination import benchmark_matches, is_contaminated
from tradelens.llm.repeated_lines import drop_lines, repeated_lines
from tradelens.llm.repeated_passages import remove_repeated_passages
from tradelens.llm.simhash import near_duplicates
from tradelens.llm.suffix_matches import repeated_passages

from small_documents import docs


def words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict:
    """Made-up documents: passages that several share, copies, a word exchanged, and odd cases."""
    rng = random.Random(3)
    shared = [words(rng, 70), words(rng, 25), words(rng, 55)]
    made = {}
    for i in range(40):
        parts = [words(rng, rng.randrange(1, 80)) for _ in range(3)]
        parts.insert(rng.randrange(4), rng.choice(shared) if i % 3 else [])
        made[i] = "\n".join(" ".join(p) for p in parts)
    made |= {50: made[3], 51: made[3], 52: made[4].replace(" ", "  "), 53: made[5].replace("a", "A"), 60: None, 61: "", 62: " \n\t ",
             63: "same " * 300, 64: "one", 65: "ünï çödé İ ſ " * 9, 66: " ".join(words(rng, 20_000))}
    line = made[7].split("\n")[0].split(" ")
    made[70] = " ".join(line[:-1] + ["changed"]) + "\n" + " ".join(line[:2] + ["more"] + line[2:])
    return made


def covered(texts: dict, width: int, later: bool) -> dict[int, set[int]]:
    """The words inside windows that repeat: an earlier one (`later`), or any other."""
    first, count, gone = {}, Counter(), {}
    windows = [(doc, i, tuple(w[i:i + width])) for doc in sorted(texts) for w in [(texts[doc] or "").encode().split()]
               for i in range(len(w) - width + 1)]
    count.update(key for _, _, key in windows)
    for doc, i, key in windows:
        if first.setdefault(key, (doc, i)) != (doc, i) if later else count[key] > 1:
            gone.setdefault(doc, set()).update(range(i, i + width))
    return gone


def test_passages_that_came_earlier_are_removed(docs, texts):
    want = covered(texts, 20, later=True)
    got = remove_repeated_passages(docs(texts, more=[(3, texts[3]), (None, texts[3])]), 20).collect()
    assert Counter(r.doc_id for r in got) == Counter([*texts, 3])
    for r in got:
        own = (texts[r.doc_id] or "").encode().split()
        gone = want.get(r.doc_id, set())
        assert r.n_words == len(own)
        assert {i for a, b in r.removed for i in range(a, b)} == gone
        assert r.text.encode() == b" ".join(w for i, w in enumerate(own) if i not in gone)


def test_shared_passages_are_found_in_full(docs, texts):
    got: dict = {}
    for r in repeated_passages(docs(texts, more=[(3, texts[3]), (None, texts[3])]), 50).collect():
        got.setdefault(r.doc_id, set()).update(range(r.start, r.end))
        assert r.first_doc_id <= r.doc_id
    assert got == covered(texts, 50, later=False)


@pytest.fixture
def small_batches(spark):
    """Arrow batches of 50 rows, so that a few hundred texts fill several."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 50)
    yield
    spark.conf.set(name, before)


def test_words_shared_before_a_frequent_phrase_are_found_across_batches(docs, small_batches):
    # Made-up texts: all hold one phrase, and each two of them share the words before it as well.
    rng = random.Random(5)
    phrase, own = words(rng, 30), [words(rng, 25) for _ in range(300)]
    made = {i: " ".join(words(rng, 10) + own[i % 300] + phrase + words(rng, 10)) for i in range(600)}
    got: dict = {}
    for r in repeated_passages(docs(made), 50).collect():
        got.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    assert got == covered(made, 50, later=False)


def test_passages_among_many_partial_copies_are_found(docs):
    # Made-up texts: two share 50 words, 40 others hold the first 48 of these and 40 the last 48.
    rng = random.Random(8)
    made = []
    for _ in range(12):
        passage = words(rng, 50)
        made += [words(rng, 45) + part + words(rng, 45) for part in [passage] * 2 + [passage[:48]] * 40 + [passage[2:]] * 40]
    rng.shuffle(made)
    made = {i: " ".join(text) for i, text in enumerate(made)}
    want, got = covered(made, 50, later=False), {}
    for r in repeated_passages(docs(made), 50).collect():
        got.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    assert len(want) == 24 and got == want


def test_every_copy_names_the_first_document_across_batches(docs, small_batches):
    # Made-up texts: all hold one passage, each among words of its own.
    passage = words(random.Random(6), 60)
    made = {i: " ".join([f"before{i}"] * 10 + passage + [f"after{i}"] * 10) for i in range(7, 307)}
    got = repeated_passages(docs(made), 50).collect()
    assert {(r.doc_id, r.start, r.end, r.first_doc_id) for r in got} == {(i, 10, 70, 7) for i in made}


def test_lines_that_repeat_but_for_a_word(docs, texts):
    seen, want = [], set()
    for doc in sorted(texts):
        for i, line in enumerate((texts[doc] or "").split("\n")):
            w = [x.decode() for x in line.encode().split()]
            if not w:
                continue

            def near(v):
                if abs(len(v) - len(w)) > 1 or min(len(v), len(w)) < 5:
                    return v == w
                head = next((k for k, (a, b) in enumerate(zip(v, w)) if a != b), min(len(v), len(w)))
                return v == w or v[head + (len(v) >= len(w)):] == w[head + (len(w) >= len(v)):]

            if any(near(v) for v in seen):
                want.add((doc, i))
            seen.append(w)
    table = docs(texts, more=[(3, texts[3]), (None, texts[3])])
    found = repeated_lines(table)
    assert {(r.doc_id, r.line_no) for r in found.collect()} == want
    left = {r.doc_id: r.text for r in drop_lines(table, found).collect() if r.doc_id is not None}
    for doc, text in texts.items():
        lines = [x for i, x in enumerate((text or "").split("\n")) if (doc, i) not in want]
        if any(x.split() for x in lines) or not any(d == doc for d, _ in want):
            assert left[doc] == (None if text is None else "\n".join(lines))
        else:
            assert doc not in left


def test_fingerprints_and_their_groups(docs, texts):
    def fingerprint(text):
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    bits = {doc: fingerprint(text) for doc, text in texts.items()}
    root = {doc: doc for doc in bits}
    for _ in bits:  # the smallest id spreads along the links
        root = {a: min(root[b] for b in bits if (bits[a] ^ bits[b]).bit_count() <= 2) for a in bits}
    got = near_duplicates(docs(texts, more=[(3, texts[3]), (None, texts[3])])).collect()
    assert Counter(r.doc_id for r in got) == Counter([*texts, 3])
    assert all((r.fingerprint, r.component_id) == (f"{bits[r.doc_id]:016x}", root[r.doc_id]) for r in got)


def test_benchmark_passages_are_counted_word_by_word(spark, docs, texts):
    split = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {1: " ".join(texts[3].split()[5:40]).upper(), 2: texts[8][:90], 3: "one", 4: None, 5: "...", 30: texts[3], 6: "ünï ÇÖDÉ"}
    windows: dict = {}
    for item, text in items.items():
        w = split.findall((text or "").encode().lower())
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    table = spark.createDataFrame([*items.items(), (None, "x")], "item_id long, text string").withColumn("phrase", F.lit(1))
    for r in benchmark_matches(docs(texts, more=[(3, texts[3]), (None, "one")]), table).withColumn("bad", is_contaminated()).collect():
        w = split.findall((texts[r.doc_id] or "").encode().lower())
        found = [(i, len(k), who) for k, who in windows.items() for i in range(len(w) - len(k) + 1) if tuple(w[i:i + len(k)]) == k]
        hit = {j for i, n, _ in found for j in range(i, i + n)}
        assert (r.n_words, r.n_hit) == (len(w), len(hit))
        assert r["items"] == sorted(set().union(*(who for _, _, who in found)))
        assert r.bad == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_empty_tables_give_empty_results(spark, docs):
    empty = docs({1: "a"}).filter("doc_id > 1")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (remove_repeated_passages(empty), repeated_passages(empty), repeated_lines(empty), near_duplicates(empty),
                   benchmark_matches(empty, benchmark)):
        assert result.count() == 0
    assert benchmark_matches(docs({1: "a b"}), benchmark).first().n_hit == 0
