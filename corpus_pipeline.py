"""From raw documents to training sequences, in five steps.

Each step is a function of (spark, docs, root): `docs` has the columns of the documents table, and `root`
is the folder of the tables. What a step returns is written and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import join_small, materialize, share_library
from tradelens.llm.contamination import benchmark_matches, is_contaminated
from tradelens.llm.jobs import score_by_labels
from tradelens.llm.packing import pack
from tradelens.llm.repeated_lines import drop_lines, repeated_lines
from tradelens.llm.simhash import near_duplicates


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` less those whose doc_id is in `rejected`."""
    return join_small(docs, materialize(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are probably not toxic."""
    share_library(spark)
    return _without(docs, score_by_labels(docs, _table(spark, root, "labels")).filter("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those with no other lines go."""
    kept = drop_lines(docs, materialize(repeated_lines(docs), "repeated-lines"))
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    share_library(spark)
    return _without(docs, near_duplicates(docs, shingle=3, radius=2).filter("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not made up of benchmark passages to a twentieth or more."""
    return _without(docs, benchmark_matches(docs, _table(spark, root, "benchmark"), width=13).filter(is_contaminated()))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The remaining documents' token ids in sequences of 2048: a row per piece."""
    share_library(spark)
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All steps over the documents table."""
    docs = _table(spark, root, "documents")
    for name, step in STAGES:
        docs = materialize(step(spark, docs, root), name.replace(" ", "-"))
    return docs
