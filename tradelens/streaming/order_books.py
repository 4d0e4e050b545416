"""Order books kept current as they are fetched again, a whole book at a time.

Landed orders are stored once, by response. A small table says which responses make up each book's last complete
fetch, and a book is replaced by naming others there. So a half-landed fetch changes nothing, and no order is
copied or rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.operators.fetches import complete_answers, fetched_orders, newest_answers, unfinished_responses
from tradelens.sources.store import VersionedTable, read_partitioned
from tradelens.sources.tables import LANDED_ORDERS, LANDED_RESPONSES
from tradelens.streaming.jobs import file_stream, run_stream

#: Responses whose orders are stored together. Ids ascend with time, so a book reads its last few parts only.
RESPONSES_PER_PART = 10_000
STORED_ORDERS = T.StructType([*LANDED_ORDERS.fields, T.StructField("part", T.LongType())])


def _part():
    return F.floor(F.col("response_id") / RESPONSES_PER_PART).alias("part")


def update_order_books(spark: SparkSession, folder: str, store: str, responses_glob: str = "landed_responses*.parquet",
                       orders_glob: str = "landed_orders*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Bring the books in `store` up to the response logs and orders in `folder`; call it as often as wanted.

    The log is read first and the orders after it. An order body is written before its log row, so when the books
    are switched at the end, every order that they name is there. Of the log, rows before a book's last complete
    fetch are forgotten; what is kept grows with the number of books, not with time. Both streams keep their
    progress in `store`: a stopped run goes on where it was, and without new files nothing is written.
    """
    log = VersionedTable(spark, f"{store}/log", keep=2)

    def note(batch: DataFrame, batch_id: int) -> None:
        before = log.read(LANDED_RESPONSES)
        rows = batch if before is None else before.unionByName(batch)
        log.write(unfinished_responses(rows).select(*LANDED_RESPONSES.fieldNames()))

    run_stream(file_stream(spark, folder, LANDED_RESPONSES, responses_glob, max_files_per_trigger).writeStream.foreachBatch(note),
               f"{store}/checkpoint-log")
    orders = file_stream(spark, folder, LANDED_ORDERS, orders_glob, max_files_per_trigger).withColumn("part", _part())
    run_stream(orders.writeStream.format("parquet").partitionBy("part").option("path", f"{store}/orders"), f"{store}/checkpoint-orders")

    known = log.read(LANDED_RESPONSES)
    if known is not None:
        answers = newest_answers(complete_answers(known)).withColumn("part", _part())
        books, before = VersionedTable(spark, f"{store}/books", keep=2), None
        before = books.read()
        if before is None or not answers.exceptAll(before).isEmpty() or not before.exceptAll(answers).isEmpty():
            books.write(answers)


def read_order_books(spark: SparkSession, store: str) -> DataFrame:
    """Every book's orders as of its last complete fetch; an order on several pages once, as on the first."""
    answers = VersionedTable(spark, f"{store}/books").read()
    orders = read_partitioned(spark, f"{store}/orders", STORED_ORDERS)
    if answers is None:
        answers = complete_answers(spark.createDataFrame([], LANDED_RESPONSES)).withColumn("part", _part())
    if orders is None:
        orders = spark.createDataFrame([], STORED_ORDERS)
    return fetched_orders(answers, orders, ("part", "response_id"))
