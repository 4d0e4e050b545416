"""Report presentation: searched and sorted pages, display text, JSON export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import keyword_match, percent_text, thousands_text


def search_rows(report: DataFrame, term: str) -> DataFrame:
    """Rows whose string or integer columns contain the term, case-insensitively."""
    cols = [(f.name, f.dataType) for f in report.schema.fields]
    return report.filter(keyword_match(cols, term))


def report_page(report: DataFrame, term: str, sort: Sequence[Column], page: int = 1,
                size: int = 50) -> DataFrame:
    """One page of the rows matching `term`, ranked by `sort`, with their position.

    The page is a top-k: ``orderBy().limit(page * size)`` keeps at most that
    many rows per partition before the final merge, so only the page and the
    ones before it ever meet in one task.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    top = search_rows(report, term).orderBy(*sort).limit(page * size)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*sort)).cast("int"))
    return (ranked.filter(F.col("position") > (page - 1) * size)
            .select("position", *report.columns))


def rank_stored(stored: DataFrame, rows_per_part: int) -> DataFrame:
    """`stored`, written in sort order with its `run` and `row`, with each row's position and its part of the report."""
    runs = stored.groupBy("run").agg(F.min("row").alias("first"), F.count("*").alias("size"))  # one row for each written partition
    before = F.sum("size").over(Window.orderBy("run")) - F.col("size")
    position = F.col("row") - F.col("first") + F.col("before") + 1
    ranked = stored.join(F.broadcast(runs.select("run", "first", before.alias("before"))), "run").withColumn("position", position)
    return ranked.drop("run", "row", "first", "before").withColumn("part", F.floor((F.col("position") - 1) / rows_per_part))


def formatted_money_report(report: DataFrame, keys: Sequence[str], money: Sequence[str],
                           ratios: Sequence[str]) -> DataFrame:
    """Display text: thousands separators for money columns, two-decimal percentages for ratios."""
    return report.select(*keys, *[thousands_text(c).alias(f"{c}_text") for c in money],
                         *[percent_text(c).alias(f"{c}_text") for c in ratios])
