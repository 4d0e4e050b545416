"""Secrets in texts: by the forms they are known by, and by how random their characters are.

Two first-order Markov models, of random strings and of the words and identifiers that people write, give each
pair of neighbouring characters a log-likelihood ratio. A long run of characters whose ratios add up to more
than `least` is likelier to be a key than a name, whatever stands before it.
"""

from __future__ import annotations

import json
import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Secrets known by their form, in the order in which they are listed: pattern, the group whose length counts,
#: and the least length of that group.
FORMS = {
    "assign": (r"""(?i)(?=[psta])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
#: Runs that the models judge, and those that count as words when they are trained.
RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
WORD = r"[A-Za-z0-9+/_-]{3,}"
#: Characters of these runs lie between these codes.
FIRST, CODES = ord("+"), ord("z") - ord("+") + 1
#: Random strings that the first model is trained on.
RANDOM_STRINGS = 20_000
#: Pairs of each character that the models take as seen, dealt by how often the second one occurs at all.
PRIOR = 10
#: Log of how many times likelier a run must be as a random string: a million.
LEAST_RATIO = math.log(1e6)


def _spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """The matches of `pattern`, left to right: kind, start and end (in characters, end exclusive) and value."""
    matches, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    sizes = F.zip_with(F.split(text, pattern, -1), F.arrays_zip(matches.alias("found"), values.alias("value")),
                       lambda before, m: F.struct(F.length(before).alias("before"), F.length(m["found"]).alias("size"), m["value"].alias("value")))
    none = F.array().cast("array<struct<start:int,kind:string,end:int,value:string>>")
    placed = F.reduce(F.filter(sizes, lambda m: m["size"].isNotNull()), F.struct(F.lit(0).alias("at"), none.alias("spans")), lambda done, m: F.struct(
        (done.at + m.before + m["size"]).alias("at"),
        F.concat(done.spans, F.array(F.struct((done.at + m.before).alias("start"), F.lit(kind).alias("kind"),
                                              (done.at + m.before + m["size"]).alias("end"), m["value"].alias("value")))).alias("spans")),
                      lambda done: F.filter(done.spans, lambda s: F.length(s["value"]) >= least))
    return F.when(text.rlike(pattern), placed).otherwise(none)


def known_secrets(text: Column) -> Column:
    """The secrets in `text` that FORMS describe, by start and then in the order of FORMS."""
    kinds = F.array(*map(F.lit, FORMS))
    found = F.concat(*[_spans(text, kind, *form) for kind, form in FORMS.items()])
    return F.transform(F.array_sort(F.transform(found, lambda s: F.struct(s.start, F.array_position(kinds, s.kind).alias("rank"), s.alias("span")))), lambda s: s.span)


def random_strings(spark: SparkSession) -> DataFrame:
    """Strings without any pattern (text), in the alphabets that keys are written in."""
    digest = F.sha2(F.col("id").cast("string"), 512)
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    return spark.range(RANDOM_STRINGS).select(F.element_at(F.array(digest, base64, F.upper(base64)), (F.col("id") % 3 + 1).cast("int")).alias("text"))


def written_words(docs: DataFrame) -> DataFrame:
    """Every distinct word or identifier (text) of those `docs` that hold no known secret."""
    clean = reduce(lambda kept, form: kept.filter(~F.col("text").rlike(form[0])), FORMS.values(), docs.select("text"))
    return clean.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("text")).distinct()


def _pairs(samples: DataFrame) -> dict[int, int]:
    """How often each two characters follow each other; at most CODES squared rows."""
    codes = F.transform(F.split("text", ""), lambda c: F.ascii(c) - FIRST)
    pairs = samples.select(F.explode(F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: a * CODES + b)).alias("pair"))
    return {r.pair: r["count"] for r in pairs.filter("pair is not null").groupBy("pair").count().collect()}


def pair_ratios(secret: DataFrame, ordinary: DataFrame) -> list[float]:
    """The log-likelihood ratio of each pair of characters, from samples (text) of secrets and of ordinary strings."""
    logs = []
    for counts in (_pairs(secret), _pairs(ordinary)):
        table = np.zeros(CODES * CODES)
        table[list(counts)] = list(counts.values())
        table = table.reshape(CODES, CODES)
        alone = (table.sum(axis=0) + 0.5) / (table.sum() + 0.5 * CODES)
        logs.append(np.log((table + PRIOR * alone) / (table.sum(axis=1, keepdims=True) + PRIOR)))
    return (logs[0] - logs[1]).round(3).ravel().tolist()


def _ratio(run: Column, ratios: Column) -> Column:
    """How much likelier `run` is as a random string, as the log of the ratio."""
    codes = F.transform(F.split(run, ""), lambda c: F.ascii(c) - FIRST)
    pairs = F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: F.get(ratios, a * CODES + b))
    return F.reduce(pairs, F.lit(0.0), lambda total, r: total + F.coalesce(r, F.lit(0.0)))


def find_secrets(docs: DataFrame, ratios: list[float], least: float = LEAST_RATIO) -> DataFrame:
    """The secrets in the texts of `docs` (doc_id, text).

    Returns doc_id, known and random: lists of kind, start, end (characters, end exclusive) and value. `random` has
    the runs that the models behind `ratios` take for keys and that lie outside all known secrets. Null texts count as
    empty; each row gets a row, repeated or without doc_id; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    found = docs.select("doc_id", known_secrets(text).alias("known"), _spans(text, "random", RUN).alias("runs"))
    new = F.filter("runs", lambda r: ~F.exists("known", lambda k: (k.start < r.end) & (r.start < k.end)) & (_ratio(r["value"], table) >= least))
    return found.select("doc_id", "known", new.alias("random"))


def listed(spans: Column) -> Column:
    """`spans` as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
