"""Column expressions: rounding, guarded division, UTC time parts and display text."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.functions import (
    exact_sum, parse_http_date, percent_text, round1, round2, round_half_up, thousands_text,
    trunc_toward_zero, utc_hour, utc_hour_start, utc_weekday,
)

from conftest import ts


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize("x", [2.125, 2.135, 0.125, -0.001, 84.8, 1234.565, 10 / 2.12, -7.005])
def test_round2_matches_numpy_on_the_scaled_double(spark, x):
    got = one(spark, round2(F.lit(x)))
    assert got == float(np.round(x, 2)) + 0.0
    assert str(got) != "-0.0"


def test_round2_ties_go_to_even(spark):
    assert one(spark, round2(F.lit(2.125))) == 2.12
    assert one(spark, round2(F.lit(0.375))) == 0.38


def test_round1_and_half_up(spark):
    assert one(spark, round1(F.lit(39.95))) == round(39.95 * 10) / 10
    assert one(spark, round_half_up(F.lit(2.5))) == 3
    assert one(spark, round_half_up(F.lit(2.4999))) == 2
    assert one(spark, round_half_up(F.lit(-2.5))) == -2
    assert one(spark, trunc_toward_zero(F.lit(-2.7))) == -2.0
    assert one(spark, trunc_toward_zero(F.lit(120.9))) == 120.0


def test_utc_parts_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = F.lit(ts("2024-03-11 08:10:00"))
        assert one(spark, utc_hour(t)) == 8
        assert one(spark, utc_weekday(t)) == 0  # a Monday
        assert one(spark, F.unix_seconds(utc_hour_start(t))) == int(ts("2024-03-11 08:00").timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_http_date_parses_in_utc_and_rejects_junk(spark):
    got = one(spark, F.unix_seconds(parse_http_date(F.lit("Mon, 02 Nov 2026 11:04:00 GMT"))))
    assert got == int(ts("2026-11-02 11:04:00").timestamp())
    # the weekday is not checked against the date
    assert one(spark, parse_http_date(F.lit("Fri, 02 Nov 2026 11:04:00 GMT"))) is not None
    assert one(spark, parse_http_date(F.lit("yesterday"))) is None
    assert one(spark, parse_http_date(F.lit(None).cast("string"))) is None


@pytest.mark.parametrize("x,want", [(1234.5, "1,234.5"), (0.0004, "0"), (1234567.0625, "1,234,567.063"),
                                    (1.0005, "1"),  # the double is just below 1.0005
                                    (-1234.0, "-1,234"), (1000000.0, "1,000,000")])
def test_thousands_text(spark, x, want):
    assert one(spark, thousands_text(F.lit(x))) == want


def test_percent_text(spark):
    assert one(spark, percent_text(F.lit(0.41666))) == "41.67%"
    assert one(spark, percent_text(F.lit(0.00125))) == "0.13%"   # exact tie rounds away from zero
    assert one(spark, percent_text(F.lit(-0.5))) == "-50.00%"
    assert one(spark, percent_text(F.lit(12.3456))) == "1234.56%"
    assert one(spark, percent_text(F.lit(None).cast("double"))) is None


def test_exact_sum_does_not_depend_on_partitioning(spark):
    vals = [0.1, 0.2, 0.3, 1e9 + 0.07, -0.3, 13.09 * 1000]
    df = spark.createDataFrame([(v,) for v in vals * 50], "x double")
    totals = {df.repartition(n).agg(exact_sum("x")).first()[0] for n in (1, 3, 7)}
    assert len(totals) == 1
