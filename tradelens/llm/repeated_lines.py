"""Lines that repeat an earlier line of the corpus, word for word or but for one word.

Lines with equal words meet by hash. To find lines that are one word apart, each line is taken with each
of its words left out, and also as it is with a gap at each place; two lines are one edit apart where
such variants are equal. Only lines that share the first or second half of their words with another line
can be, so only those get variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tradelens.llm.common import join_small, materialize

LINE = ["doc_id", "line_no"]


def _words(line: str) -> Column:
    """The words of a line, between ASCII white space."""
    return F.array_remove(F.split(line, r"[\x20\x09-\x0D]+"), "")


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _halves(words: Column) -> Column:
    """Keys of a line's beginning and end of half its words; for even counts, of one word less too.

    Of two lines one edit apart, either the beginnings or the ends of half the shorter one's words
    are equal.
    """
    n = F.size(words)
    lengths = F.array_distinct(F.array(F.expr("n div 2"), F.expr("(n - 1) div 2")))
    return F.flatten(F.transform(lengths, lambda k: F.array(
        F.xxhash64(F.lit("first"), k, F.slice(words, F.lit(1), k)),
        F.xxhash64(F.lit("last"), k, F.slice(words, n - k + 1, k)))))


def _variants(lines: DataFrame) -> DataFrame:
    """A key for each line (doc_id, line_no, words) without each word, and with a gap at each place.

    A key joins hashes of what comes before the place and of what comes after it. They add up word by
    word, so the work grows with the length of a line, not with its square.
    """
    words = lines.select(*LINE, F.size("words").alias("n"), F.posexplode("words").alias("place", "word")).select(
        *LINE, "n", "place", F.xxhash64("word", "place").alias("a"), F.xxhash64("word", F.col("n") - F.col("place")).alias("b"))
    line = W.partitionBy(*LINE)
    so_far = line.orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    sums = words.select(*LINE, "n", "place", "a", "b", F.bit_xor("a").over(so_far).alias("head"),
                        F.bit_xor("b").over(so_far).alias("b_head"), F.bit_xor("b").over(line).alias("b_all"))
    before, after = F.col("head").bitwiseXOR(F.col("a")), F.col("b_all").bitwiseXOR(F.col("b_head"))

    def variant(key: Column, place: Column, left_out: int) -> Column:
        return F.struct(key.alias("key"), place.alias("place"), F.lit(left_out).alias("left_out"))

    left_out = variant(F.xxhash64(before, after), F.col("place"), 1)
    gap = variant(F.xxhash64(before, after.bitwiseXOR(F.col("b"))), F.col("place"), 0)
    end = variant(F.xxhash64("head", after), F.col("n"), 0)
    made = F.when(F.col("place") == F.col("n") - 1, F.array(left_out, gap, end)).otherwise(F.array(left_out, gap))
    return sums.select(*LINE, F.inline(made))


def repeated_lines(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """The lines of `docs` (doc_id, text) that an earlier line repeats.

    A line repeats if an earlier one, in a document with a smaller id or higher up in the same one, has
    the same words, or, for lines of `least_words` words or more, differs by one word put in, left out or
    exchanged. Lines are judged on the input, and the first of its kind stays.

    Returns doc_id, line_no (from 0), first_doc_id and first_line_no (such an earlier line) and exact
    (whether that has the same words). Blank lines and null texts never repeat. Rows without doc_id are
    left out; rows that repeat a doc_id count as one document; other columns are ignored; an empty table
    gives an empty result.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    words = F.col("words")
    lines = materialize(
        _lines(docs).select(*LINE, _words("line").alias("words")).withColumn("n", F.size("words")).filter("n > 0")
        .select(*LINE, F.xxhash64("words").alias("hash"), F.hash("words").alias("check"),
                F.when(F.col("n") >= least_words, _halves(words)).alias("halves")), "lines")
    distinct = materialize(lines.groupBy("hash", "check").agg(
        F.min(F.struct(*LINE)).alias("first"), F.max(F.struct(*LINE)).alias("last"),
        F.first("halves").alias("halves")), "distinct-lines")

    repeats = materialize(distinct.filter("first <> last").select("hash", "check", "first"), "repeats")
    exact = (lines.select(*LINE, "hash", "check").join(repeats, ["hash", "check"]).filter(F.struct(*LINE) != F.col("first"))
             .select(*LINE, "first", F.lit(True).alias("exact")).distinct())

    halves = distinct.select("first.*", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    close = materialize(halves.join(shared, "half").select(*LINE).distinct(), "close-lines")
    texts = materialize(join_small(_lines(docs), close, LINE, "inner", 200_000).select(*LINE, _words("line").alias("words"))
                        .dropDuplicates(LINE), "close-texts")
    variants = materialize(_variants(texts), "variants")
    place = F.struct(*LINE, "place", "left_out")
    earliest = variants.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    pairs = variants.join(earliest, "key").filter(F.struct(*LINE) > F.struct("first.doc_id", "first.line_no"))
    first_texts = texts.select(F.col("doc_id").alias("first_doc_id"), F.col("line_no").alias("first_line_no"),
                               F.col("words").alias("first_words"))

    def rest(words: str, place: Column, left_out: Column) -> Column:
        return F.concat(F.slice(words, F.lit(1), place), F.slice(words, place + left_out + 1, F.size(words)))

    near = (pairs.select(*LINE, "place", "left_out", "first", F.col("first.doc_id").alias("first_doc_id"),
                         F.col("first.line_no").alias("first_line_no"))
            .join(texts, LINE).join(first_texts, ["first_doc_id", "first_line_no"])
            .filter(rest("words", F.col("place"), F.col("left_out"))
                    == rest("first_words", F.col("first.place"), F.col("first.left_out")))
            .groupBy(*LINE).agg(F.min(F.struct(F.col("first_doc_id").alias("doc_id"), F.col("first_line_no").alias("line_no")))
                                .alias("first")).withColumn("exact", F.lit(False)))
    return exact.union(near.select(*LINE, "first", "exact")).groupBy(*LINE).agg(
        F.max(F.struct("exact", "first")).alias("found")).select(
        *LINE, F.col("found.first.doc_id").alias("first_doc_id"), F.col("found.first.line_no").alias("first_line_no"), "found.exact")


def drop_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """`docs` without the lines (doc_id, line_no) of `repeated`; a text that had words and loses all of them goes.

    All columns stay as they are but for text. Documents without such lines are not touched.
    """
    gone = repeated.groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("gone"))
    steps = F.zip_with(F.concat(F.array(F.lit(-1)), F.slice("gone", F.lit(1), F.size("gone") - 1)), "gone",
                       lambda a, b: F.concat(F.array_repeat(F.lit(True), b - a - 1), F.array(F.lit(False))))
    flags = gone.select(F.col("doc_id").alias("__id"), F.flatten(steps).alias("__stays"))
    stay = F.zip_with(F.split("text", "\n"), "__stays", lambda line, stays: F.when(F.coalesce(stays, F.lit(True)), line))
    text = F.when(F.col("__stays").isNull(), F.col("text")).otherwise(F.array_join(F.array_compact(stay), "\n"))
    left = docs.join(flags, F.col("doc_id") == F.col("__id"), "left").withColumn("text", text)
    return left.filter(F.col("__stays").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
