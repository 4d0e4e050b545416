"""Token totals by source, language and tokenizer, kept up to date by changes alone.

A store has a ledger of what each batch of changes put in or took out, a line per document, and the sums of
those lines. Totals add up the batches' sums; no text is counted twice. A batch counts once its number
stands among the commits, so a run that broke off leaves nothing behind and may be repeated.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from pathlib import PurePath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tokens import default_tokenizer, word_encoder

GROUP = ["source", "lang", "tokenizer"]
_COMMIT = "batch long, attempt string"
_LINE = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long, batch long"
_SUM = "source string, lang string, tokenizer string, documents long, tokens long"


def _commits(spark: SparkSession, store: str) -> dict[int, str]:
    """The attempt that counts for each batch: the first in order of name, should two have been committed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/commits")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return {}
    rows = spark.read.schema(_COMMIT).parquet(f"{store}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return {r.batch: r.attempt for r in rows.collect()}


def _parts(spark: SparkSession, store: str, kind: str, schema: str) -> DataFrame:
    attempts = _commits(spark, store).values()
    return spark.read.schema(schema).parquet(*(f"{store}/{kind}/{a}" for a in attempts)) if attempts else spark.createDataFrame([], schema)


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """`docs` (doc_id, text, source, lang) with the tokens of each whole text in place of the text."""
    path = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(3), []
            for at in range(0, len(texts), 256):
                counts += [len(ids) // 4 for ids in word_encoder(path).encode([t or "" for t in texts.slice(at, 256).to_pylist()])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(counts, pa.int64())], names=["doc_id", "source", "lang", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("source", "lang", "text"))).mapInArrow(
        count, "doc_id long, source string, lang string, tokens long")


def tokenizer_version(path: str) -> str:
    """The name of a tokenizer file and a hash of what it holds, so that a changed file counts as another version."""
    with open(path, "rb") as file:
        return f"{PurePath(path).stem}@{hashlib.file_digest(file, 'sha256').hexdigest()[:8]}"


def apply_changes(spark: SparkSession, store: str, batch: int, written: DataFrame | None = None,
                  deleted: DataFrame | None = None, tokenizer: str | None = None) -> None:
    """Put one batch of changes into the totals of the folder `store`.

    `written` (doc_id, text, source, lang) holds new and revised documents, `deleted` (doc_id) those that
    are gone. A revised document first takes back what it counted before with this tokenizer, a deleted one
    what it counted with any. Batches have rising numbers; one that is committed already is skipped. Null texts have no tokens; null sources and languages
    are groups of their own. Rows without doc_id are left out. Of rows that repeat a doc_id in a batch the
    one with most tokens counts; a document both written and deleted is deleted. Other columns are ignored.
    """
    if batch in _commits(spark, store):
        return
    name = tokenizer_version(tokenizer or default_tokenizer())
    attempt = f"{batch:012d}-{uuid.uuid4().hex[:12]}"
    gone = (deleted.select(F.col("doc_id").cast("long")) if deleted is not None else spark.createDataFrame([], "doc_id long")).distinct()
    new = spark.createDataFrame([], _LINE)
    if written is not None:
        new = (count_tokens(written.filter("doc_id is not null"), tokenizer)
               .groupBy("doc_id").agg(F.max(F.struct("tokens", "source", "lang")).alias("d")).join(gone, "doc_id", "left_anti")
               .select("doc_id", "d.source", "d.lang", F.lit(name).alias("tokenizer"), F.lit(1).cast("long").alias("documents"),
                       "d.tokens", F.lit(batch).cast("long").alias("batch")))
    path = f"{store}/ledger/{attempt}"
    before = _parts(spark, store, "ledger", _LINE)
    if _commits(spark, store):
        new.write.parquet(f"{store}/counted/{attempt}")
        new = spark.read.schema(_LINE).parquet(f"{store}/counted/{attempt}")
        changed = new.select("doc_id", F.lit(False).alias("gone")).union(gone.select("doc_id", F.lit(True)))
        back = (before.join(changed, "doc_id").filter(F.col("gone") | (F.col("tokenizer") == name)).groupBy("doc_id", *GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .filter("documents <> 0").select("doc_id", *GROUP, -F.col("documents"), -F.col("tokens"), F.lit(batch).cast("long")))
        new = new.union(back)
    new.write.parquet(path)
    (spark.read.schema(_LINE).parquet(path).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
     .coalesce(1).write.parquet(f"{store}/sums/{attempt}"))
    spark.createDataFrame([(batch, attempt)], _COMMIT).coalesce(1).write.mode("append").parquet(f"{store}/commits")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, over all committed batches."""
    return (_parts(spark, store, "sums", _SUM).groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0"))
