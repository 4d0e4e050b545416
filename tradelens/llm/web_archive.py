"""Web archives: pages written as WARC records, read back, and listed as capture histories.

Spark's text writer puts the two line ends that close a record between values, so each part file is a
WARC file. Every record begins with the same identifier, made anew for each archive; no page can hold
it, so it parts the records safely on reading, also where a file is read in splits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import join_small, materialize, shuffle_partitions

END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "


def _start(archive_id: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive_id}>\r\n"


def url_key(url: Column) -> Column:
    """A sort key that keeps a site's pages together: `com,example,www)/path` for `http://www.example.com/path`."""
    rest = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.\-]*://", "")
    host = F.regexp_extract(rest, r"^([^/?#:]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"^[^/?#]*", ""))


def write_archive(pages: DataFrame, path: str, crawled_at: str = "2025-01-01T00:00:00Z", least_revisit: int = 1000) -> str:
    """Write a WARC record for each row of `pages` (page_id, url, html) to the folder `path`; returns the archive's id.

    Of pages with equal payloads of `least_revisit` bytes or more, the one with the largest page_id is
    stored whole, and the others as revisits of it. Each file is sorted by URL key and page_id. A null html
    is an empty payload, a null url an empty address. Rows without page_id are left out; repeated rows
    are written as often as they come; other columns are ignored.
    """
    archive_id = str(uuid.uuid4())
    pages = pages.filter("page_id is not null").select(
        F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digests = materialize(pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("bytes")), "payload-digests")
    shared = (digests.filter(F.col("bytes") >= least_revisit).groupBy("digest")
              .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).filter("refers_to <> least"))
    revisits = materialize(digests.filter(F.col("bytes") >= least_revisit).join(shared, "digest").filter("page_id <> refers_to")
                           .select("page_id", "refers_to").distinct(), "revisits")

    def record(page: Column) -> Column:
        return F.concat(F.lit(f"<urn:x-page:{archive_id}:"), page.cast("string"), F.lit(">"))

    is_revisit = F.col("refers_to").isNotNull()
    size = F.octet_length("html")
    block = F.octet_length(F.lit(_HTTP + END)) + F.length(size.cast("string")) + F.when(is_revisit, 0).otherwise(size)
    value = F.concat(
        F.lit(_start(archive_id)), F.lit("WARC-Type: "), F.when(is_revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record(F.col("page_id")), F.lit(f"\r\nWARC-Date: {crawled_at}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.sha1("html"),
        F.when(is_revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            record(F.col("refers_to")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), block.cast("string"),
        F.lit(END + _HTTP), size.cast("string"), F.lit(END), F.when(is_revisit, "").otherwise(F.col("html")))
    (join_small(pages, revisits, "page_id", "left").withColumn("key", url_key(F.col("url")))
     .sortWithinPartitions("key", "page_id").select(value.alias("value")).write.option("lineSep", END).text(path))
    return archive_id


def read_archive(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """The records of an archive: page_id, url, crawled_at, record_type, refers_to, payload and its size and digest.

    `payload_bytes` and `payload_digest` are those of the full payload: for a revisit, as its record states them.
    """
    text = spark.read.option("lineSep", END + _start(archive_id)).text(path)
    head, value = F.substring_index("value", END, 1), F.col("value")

    def field(name: str, pattern: str = "[^\r\n]*") -> Column:
        return F.regexp_extract("head", f"(?:^|\n){name}: ({pattern})", 1)

    heads = F.substring_index(value, END, 2)
    stated_size = F.regexp_extract(F.substring_index(heads, "\r\n", -1), r"(\d+)$", 1).cast("long")
    parts = text.select(head.alias("head"), F.octet_length(heads).alias("body"), value.cast("binary").alias("raw"),
                        stated_size.alias("payload_bytes"))
    payload = F.when(field("WARC-Type") == "response", F.substring("raw", F.col("body") + len(END) + 1, F.col("payload_bytes").cast("int")))
    read = parts.select(
        field("WARC-Record-ID", "<[^>]*").alias("id"), field("WARC-Target-URI").alias("url"), field("WARC-Date").alias("crawled_at"),
        field("WARC-Type").alias("record_type"), field("WARC-Refers-To", "<[^>]*").alias("refers"), "payload_bytes",
        field("WARC-Payload-Digest", "sha1:[0-9a-f]*").alias("stated"), payload.alias("payload"))
    last = F.substring_index("id", ":", -1).cast("long")
    refers_to = F.when(F.col("refers") != "", F.substring_index("refers", ":", -1)).cast("long")
    return read.select(last.alias("page_id"), "url", "crawled_at", "record_type", refers_to.alias("refers_to"), "payload_bytes",
                       F.coalesce(F.sha1("payload"), F.substring_index("stated", ":", -1)).alias("payload_digest"), "payload")


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser, so a step replays one path."""
    k = len(runs)
    places = [0] * k

    def beats(a: int, b: int) -> bool:
        if places[a] == len(runs[a]) or places[b] == len(runs[b]):
            return places[b] == len(runs[b]) and (places[a] < len(runs[a]) or a < b)
        return (runs[a][places[a]], a) < (runs[b][places[b]], b)

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and places[best] < len(runs[best]):
        yield runs[best][places[best]]
        places[best] += 1
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def capture_histories(records: DataFrame) -> DataFrame:
    """The index of `records` in global order of URL key, time and page_id.

    Rows go to ranges of keys. They come there as pieces of the files' sorted runs, which each task
    merges. All columns but the payload stay, after `url_key`.
    """
    index = records.drop("payload").select(url_key(F.col("url")).alias("url_key"), "crawled_at", "page_id", "url", "record_type",
                                           "refers_to", "payload_bytes", "payload_digest")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[list[tuple]] = []
        schema = None
        for batch in batches:
            schema = batch.schema
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                row = (row[:3], row[3:])
                if runs and runs[-1][-1][0] <= row[0]:
                    runs[-1].append(row)
                else:
                    runs.append([row])
        # Rows compare by key alone: what follows it may hold nulls.
        order = merge_runs([[(row[0], r, i) for i, row in enumerate(run)] for r, run in enumerate(runs)])
        rows = [(*key, *runs[r][i][1]) for key, r, i in order]
        for at in range(0, len(rows), 10_000):
            columns = zip(*rows[at:at + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    return index.repartitionByRange(shuffle_partitions(records), "url_key", "crawled_at", "page_id").mapInArrow(merge, index.schema)
