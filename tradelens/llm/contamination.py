"""Benchmark passages in a corpus, found through a positional inverted index.

Every window of a benchmark item is a phrase. Its rarest words in the corpus are looked up: the index
lists each place of such a word, and subtracting the word's place in the phrase gives where the phrase
would begin. Only where the lists of the rarest words agree is the text itself compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tradelens.llm.common import join_small, materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _fold(text: Column) -> Column:
    """A-Z as a-z; other letters stay as they are."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _words(text: str) -> Column:
    """The runs of ASCII letters, ASCII digits and non-ASCII characters, case kept."""
    return F.regexp_extract_all(F.coalesce(F.col(text).cast("string"), F.lit("")),
                                F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))


def phrases(benchmark: DataFrame, width: int) -> DataFrame:
    """The windows of `width` words of each item (item_id, text): phrase, size and the items that hold it.

    An item of fewer words is one window; one without words has none.
    """
    items = benchmark.filter("item_id is not null").select(F.col("item_id").cast("string"), F.transform(_words("text"), _fold).alias("words"))
    last = F.greatest(F.size("words") - width, F.lit(0))
    windows = items.filter(F.size("words") > 0).select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    window = F.slice("words", F.col("at") + 1, width)
    return windows.groupBy(F.array_join(window, " ").alias("phrase")).agg(
        F.first(F.size(window)).alias("size"), F.collect_set("item_id").alias("items"))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The index entries of `terms` (term, and any other columns): each place of each term in `docs`."""
    words = docs.select("doc_id", F.posexplode(_words("text")).alias("place", "term")).withColumn("term", _fold(F.col("term")))
    return join_small(words, terms, "term", "inner")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = 13, anchors: int = 3, slop: int = 3) -> DataFrame:
    """Find the windows of `width` words of `benchmark` (item_id, text) in the texts of `docs` (doc_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, and A-Z count as a-z. Returns
    doc_id, n_words, n_hit (words inside any match), items (ids of the matched items, sorted as text)
    and n_near: phrases whose `anchors` rarest words lie within `slop` words of their places without
    an exact match.

    Null texts have no words. Rows without doc_id or item_id are left out; repeated rows each get a
    row; other columns are ignored; with an empty benchmark nothing matches.
    """
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    sought = materialize(phrases(benchmark, width), "phrases")
    terms = sought.select("phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "term"))
    vocabulary = materialize(terms.select("term").distinct(), "benchmark-terms")
    counts = postings(docs, vocabulary).groupBy("term").agg(F.count("*").alias("n"))
    rarest = (terms.join(counts, "term", "left").groupBy("phrase")
              .agg(F.array_sort(F.collect_list(F.struct("n", "offset", "term"))).alias("terms"))
              .filter(~F.exists("terms", lambda t: t.n.isNull())))
    lookups = materialize(rarest.join(sought, "phrase").select(
        "phrase", "size", "items", F.explode(F.slice("terms", 1, anchors)).alias("t"))
        .groupBy(F.col("t.term").alias("term")).agg(F.collect_list(F.struct(
            "phrase", "size", "items", F.col("t.offset").alias("offset"))).alias("uses")), "rarest-terms")

    found = postings(docs, lookups).select("doc_id", "place", F.explode("uses").alias("use")).select(
        "doc_id", "use.*", (F.col("place") - F.col("use.offset")).alias("start"))
    here = W.partitionBy("doc_id", "phrase").orderBy("start")
    needed = F.least("size", F.lit(anchors))
    agreed = found.select(
        "doc_id", "phrase", "size", "items", "start",
        (F.size(F.collect_set("offset").over(here.rangeBetween(0, 0))) == needed).alias("exact"),
        (F.size(F.collect_set("offset").over(here.rangeBetween(0, slop))) == needed).alias("near"),
    ).filter("near").distinct()
    by_doc = agreed.groupBy("doc_id").agg(F.collect_list(F.struct("phrase", "size", "items", "start", "exact")).alias("agreed"))

    def is_match(m: Column) -> Column:
        text = F.array_join(F.slice("words", F.greatest(m.start, F.lit(0)) + 1, m["size"]), " ")
        return m.exact & (m.start >= 0) & (_fold(text) == m.phrase)

    matched = (docs.join(by_doc, "doc_id", "left")
               .select("doc_id", "agreed", _words("text").alias("words"))
               .select("doc_id", F.size("words").alias("n_words"), "agreed",
                       F.when(F.col("agreed").isNotNull(), F.filter("agreed", is_match)).alias("matches")))
    hit = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m.start, m.start + m["size"] - 1))))
    exact = F.array_distinct(F.transform("matches", lambda m: m.phrase))
    near = F.array_except(F.transform("agreed", lambda m: m.phrase), exact)
    return matched.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(F.size(hit), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform("matches", lambda m: m["items"])))),
                   F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.size(near), F.lit(0)).cast("long").alias("n_near"))


def is_contaminated() -> Column:
    """Whether a twentieth of a document's words or more lie inside benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
