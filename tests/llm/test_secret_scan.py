"""Secrets found in texts, against Python's regular expressions. All credentials are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import re

import pytest

from tradelens.llm.jobs import secrets_in_documents
from tradelens.llm.secret_scan import find_secrets, listed, pair_ratios, random_strings, written_words

from small_documents import docs

PROSE = "The quick brown fox jumped over internationalization_settings and lazy_dog_counter, then read configuration-management-handbook "
KEY = base64.b64encode(hashlib.sha256(b"made up").digest()).decode().rstrip("=").replace("/", "x")
TEXTS = {
    1: None, 2: "", 3: "no secret here", 4: "password=hunter2 passWORD = 'hunter2hunter2' token: short", 5: 'é😀 API_KEY":"abcdefgh" apikey=12345678',
    6: "token = passwd:abcdefghijk", 7: f"AKIA{'A1B2' * 3} AKIAABC {'0f' * 16} {'0f' * 15} token={'ab' * 16}", 8: "secret=" * 200 + "x" * 9,
    9: PROSE * 30 + KEY, 10: f"token={KEY} " * 50, 11: "ÀAKIA0123456789ABCD" + "9" * 40, 12: "token==secret=abcdefgh", 13: "4785380592391139" * 2 + " " + "a" * 70_000,
}


def expected(text: str) -> list[str]:
    patterns = {"assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
                "access": ("AKIA[A-Z0-9]+", 0, 16), "hex": ("[0-9a-f]+", 0, 32)}
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, group, least)) in enumerate(patterns.items())
             for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
    return [name for _, _, name in sorted(found)]


def test_known_forms(docs):
    rows = find_secrets(docs(TEXTS), [0.0] * 80 * 80).select("doc_id", listed_known()).collect()
    assert dict(map(tuple, rows)) == {i: ",".join(expected(t or "")) for i, t in TEXTS.items()}


def listed_known():
    from pyspark.sql import functions as F
    return listed(F.col("known"))


def test_random_strings_stand_out(docs, spark):
    """Keys without any mark are found; long words, names, paths and numbers are not."""
    texts = docs(TEXTS)
    ratios = pair_ratios(random_strings(spark), written_words(docs({0: PROSE, 1: TEXTS[13]})))
    found = {r.doc_id: [(s.start, s.end) for s in r.random] for r in find_secrets(texts, ratios).collect()}
    at = len(PROSE * 30)
    assert found.pop(9) == [(at, at + len(KEY))]
    assert {i for i, spans in found.items() if spans} <= {7}  # half a hexadecimal key


def test_held_out_strings(docs, spark):
    """Of strings that the models never saw, nearly all random ones and no ordinary ones are found."""
    keys = {i: hashlib.blake2b(str(i).encode(), digest_size=14).hexdigest() for i in range(200)}
    names = {1000 + i: f"{a}{sep}{b}{sep}handbook_of_things" for i, (a, b, sep) in enumerate(
        (a, b, sep) for a in ("configuration", "quicksettings", "brownfoxes") for b in ("reader", "counterpart", "management") for sep in "_-")}
    found = {r.doc_id for r in find_secrets(docs(keys | names), pair_ratios(random_strings(spark), written_words(docs({0: PROSE})))).collect() if r.random}
    assert len(found & set(keys)) >= 195 and not found & set(names)


@pytest.mark.parametrize("texts", [{}, TEXTS], ids=["none", "some"])
def test_job_columns(spark, docs, scratch, texts):
    docs(texts).write.parquet(f"{scratch}/documents.parquet")
    for r in secrets_in_documents(spark, scratch).collect():
        names = expected(texts[r.doc_id] or "")
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(n.startswith(k) for n in names) for k in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == names
