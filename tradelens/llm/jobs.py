"""The operators applied to a folder of tables: each job takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import join_small, materialize, share_library
from tradelens.llm.contamination import benchmark_matches, is_contaminated
from tradelens.llm.packing import pack
from tradelens.llm.repeated_lines import repeated_lines
from tradelens.llm.repeated_passages import remove_repeated_passages
from tradelens.llm.secret_scan import FORMS, find_secrets, listed, pair_ratios, random_strings, written_words
from tradelens.llm.simhash import near_duplicates
from tradelens.llm.similar_vectors import link_similar_vectors
from tradelens.llm.suffix_matches import repeated_passages
from tradelens.llm.token_totals import apply_changes, totals
from tradelens.llm.toxicity import score, train
from tradelens.llm.web_archive import capture_histories, read_archive, write_archive
from tradelens.session import scratch_path

#: Documents whose probability of being toxic is as high as this count as toxic.
TOXIC = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    share_library(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2048 tokens: a row per piece, with a checksum of its token ids."""
    return pack(_table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of three-word shingles that differ in two bits or fewer."""
    return near_duplicates(_table(spark, root, "documents"), shingle=3, radius=2)


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 20 words or more that came earlier."""
    return remove_repeated_passages(_table(spark, root, "documents"), width=20).select(
        "doc_id", "n_words", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start).alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is toxic, learnt from three quarters of the labels.

    A quarter of the documents, by a checksum of their ids, is held out to measure accuracy.
    """
    return score_by_labels(_table(spark, root, "documents"), _table(spark, root, "labels"))


def score_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of `docs`, learnt from the `labels` that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs, labels.filter(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, by passages of 13 words."""
    found = benchmark_matches(_table(spark, root, "documents"), _table(spark, root, "benchmark"), width=13)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"), "n_near")


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line that repeats an earlier one but for at most one word, with that earlier line."""
    return repeated_lines(_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label linked at a cosine of 0.93 or more, and which one of each group to keep."""
    return link_similar_vectors(_table(spark, root, "embeddings"), least_cosine=0.93)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to a web archive and read back: how each was stored, in order of address."""
    path = scratch_path(spark, "web-archive")
    archive_id = write_archive(_table(spark, root, "pages"), path)
    return capture_histories(read_archive(spark, path, archive_id)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "crawled_at")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tokens by source, language and tokenizer, over all documents.

    Exact later copies are taken out and, with the first ones as revisions, written back, so the totals have
    gone through every kind of change and still cover the whole table.
    """
    docs, store = _table(spark, root, "documents"), scratch_path(spark, "token-totals")
    apply_changes(spark, store, 1, written=docs)
    texts = docs.filter("text is not null").select("doc_id", F.xxhash64("text").alias("a"), F.hash("text").alias("b"))
    first = texts.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = materialize(texts.join(first, ["a", "b"]).select("doc_id", "first"), "copies")
    apply_changes(spark, store, 2, deleted=copies.filter("doc_id <> first"))
    apply_changes(spark, store, 3, written=join_small(docs, copies.select("doc_id"), "doc_id", "left_semi"))
    return totals(spark, store)


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 50 words or more that occurs more than once in the documents."""
    return repeated_passages(_table(spark, root, "documents"), length=50)


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and where they and other random strings are."""
    docs = _table(spark, root, "documents")
    found = find_secrets(docs, pair_ratios(random_strings(spark), written_words(docs)))
    kinds = F.transform("known", lambda s: s.kind)
    counts = [F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in FORMS]
    every = F.array_sort(F.concat("known", "random"), lambda a, b: a.start - b.start)
    return found.select("doc_id", *counts, F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(every).alias("spans"))
