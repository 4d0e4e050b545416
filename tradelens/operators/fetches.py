"""Fetches of paged resources: which answers make up a whole one, what failed, and what changed between two.

A resource is fetched again and again. Each attempt at a page leaves a row in the response log; a page has landed
if one of its attempts did, and an order book is complete once all the pages that its first page announces have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BOOKS = ("region_orders", "structure_orders")
FETCH = ("kind", "resource_id", "fetch_id")
ORDER_COLUMNS = ("type_id", "location_id", "is_buy_order", "price", "volume_remain")


def _landed():
    return F.coalesce(F.col("status") == 200, F.lit(False))


def _announced():
    """How many pages a fetch has by its first page."""
    pages = F.min(F.when(_landed() & (F.col("page") == 1), F.col("pages")))
    return F.greatest(F.coalesce(pages, F.lit(1)), F.lit(1))


def response_states(responses: DataFrame) -> DataFrame:
    """Every page that was tried or announced: kind, resource_id, fetch_id, page, status and state.

    The state is 'fetched' if any attempt succeeded, else 'failed' or, without an answer to the last attempt or
    any attempt at all, 'missing'.
    """
    tried = responses.groupBy(*FETCH, "page").agg(
        F.max(_landed()).alias("landed"), F.max_by("status", "response_id").alias("last"), _announced().alias("pages"))
    state = F.when(F.col("landed"), "fetched").when(F.col("last").isNotNull(), "failed").otherwise("missing")
    known = tried.select(*FETCH, "page", F.when(F.col("landed"), 200).otherwise(F.col("last")).alias("status"), state.alias("state"))
    expected = tried.filter("page = 1 and landed and pages > 1").select(*FETCH, F.explode(F.sequence(F.lit(2), "pages")).alias("page"))
    untried = expected.join(tried.select(*FETCH, "page"), [*FETCH, "page"], "left_anti")
    return known.unionByName(untried.withColumns({"status": F.lit(None).cast("int"), "state": F.lit("missing")}))


def response_audit(states: DataFrame) -> DataFrame:
    """Per kind, how many responses were fetched, failed or are missing."""
    return states.groupBy("kind").agg(*[F.count_if(F.col("state") == s).alias(s) for s in ("fetched", "failed", "missing")])


def complete_answers(responses: DataFrame) -> DataFrame:
    """The answers that make up each complete fetch of an order book: kind, resource_id, fetch_id, page, response_id.

    A page's answer is its last successful attempt. Pages beyond those that the first one announces do not count.
    """
    books = responses.filter(F.col("kind").isin(*BOOKS) & _landed())
    pages = books.groupBy(*FETCH, "page").agg(F.max("response_id").alias("response_id"), F.min("pages").alias("pages"))
    whole = Window.partitionBy(*FETCH)
    announced = F.greatest(F.coalesce(F.max(F.when(F.col("page") == 1, F.col("pages"))).over(whole), F.lit(1)), F.lit(1))
    kept = pages.withColumn("announced", announced).filter(F.col("page").between(F.lit(1), F.col("announced")))
    return kept.withColumn("landed", F.count("*").over(whole)).filter("landed = announced").select(*FETCH, "page", "response_id")


def newest_answers(answers: DataFrame) -> DataFrame:
    """Of `complete_answers`, those of each book's last complete fetch."""
    newest = answers.groupBy("kind", "resource_id").agg(F.max("fetch_id").alias("fetch_id"))
    return answers.join(newest, list(FETCH), "left_semi")


def unfinished_responses(responses: DataFrame) -> DataFrame:
    """The log rows that a later one can still make a difference to: not those before a book's last complete fetch."""
    last = complete_answers(responses).groupBy("kind", "resource_id").agg(F.max("fetch_id").alias("last"))
    rows = responses.filter(F.col("kind").isin(*BOOKS)).dropDuplicates(["response_id"])
    return rows.join(last, ["kind", "resource_id"], "left").filter("last is null or fetch_id >= last").drop("last")


def fetched_orders(answers: DataFrame, orders: DataFrame, on: tuple = ("response_id",)) -> DataFrame:
    """The orders in `answers`, each once a fetch: of an order on several pages, the row of the first one."""
    rows = orders.join(answers, list(on)).groupBy(*FETCH, "order_id").agg(F.min(F.struct("page", *ORDER_COLUMNS)).alias("first"))
    return rows.select("kind", "resource_id", "order_id", "fetch_id", *[f"first.{c}" for c in ORDER_COLUMNS])


def market_sales(responses: DataFrame, orders: DataFrame) -> DataFrame:
    """What player markets sell, from how each book changes from one complete fetch to the next.

    Units that an order lost are sold; the rest of an order that is gone has ended, sold or withdrawn. Velocity is
    the units sold per day between the book's first and last complete fetch.
    """
    responses = responses.filter("kind = 'structure_orders'")
    answers = complete_answers(responses)
    books = fetched_orders(answers, orders)
    started = responses.groupBy(*FETCH).agg(F.min("fetched_at").alias("at"))
    fetches = started.join(answers.select(*FETCH).distinct(), list(FETCH), "left_semi")
    book = Window.partitionBy("kind", "resource_id").orderBy("fetch_id")
    micros = F.unix_micros("at")
    first, last = (f(micros).over(book.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) for f in (F.first, F.last))
    pairs = fetches.select(*FETCH, F.lead("fetch_id").over(book).alias("next"), ((last - first) / 86_400e6).alias("days")).filter("next is not null")
    later = books.select("kind", "resource_id", F.col("fetch_id").alias("next"), "order_id", F.col("volume_remain").alias("left"))
    sells = books.filter("not is_buy_order").join(pairs, list(FETCH)).join(later, ["kind", "resource_id", "next", "order_id"], "left")
    sold = F.when(F.col("left").isNotNull(), F.greatest(F.col("volume_remain") - F.col("left"), F.lit(0))).otherwise(0)
    return sells.groupBy(F.col("resource_id").alias("location_id"), "type_id").agg(
        F.sum(sold).alias("units_sold"), F.sum(sold * F.col("price")).alias("sold_value"),
        F.sum(F.when(F.col("left").isNull(), F.col("volume_remain")).otherwise(0)).alias("units_ended"), F.first("days").alias("days"),
    ).withColumn("velocity", F.when(F.col("days") > 0, F.col("units_sold") / F.col("days")))
