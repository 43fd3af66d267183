"""Scalar functions: text cleaning, keys, calendar parts, time arithmetic, money."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.functions import (
    date_key,
    interval_hours,
    month_from_date_key,
    ntz,
    surrogate_key,
    title_case,
    to_money,
    trim_spaces,
    whole_days_between,
)
from martforge.operators.marts import date_spine, dim_date


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("EMBU-GUACU ", "Embu-Guacu"),
        ("santa barbara d'oeste", "Santa Barbara D'Oeste"),
        ("  são joão-del rei", "São João-Del Rei"),
        ("a1b 2c", "A1b 2c"),
        ("\tx y", "\tX Y"),
        ("", ""),
        (None, None),
    ],
)
def test_title_case(spark, raw, expected):
    assert one(spark, title_case(F.lit(raw).cast("string"))) == expected


def test_trim_only_spaces(spark):
    assert one(spark, trim_spaces(F.lit(" \ta b\t "))) == "\ta b\t"


@pytest.mark.parametrize(
    "start, end, days",
    [
        ("2023-01-01 23:00:00", "2023-03-03 01:00:00", 60),
        ("2023-01-02 12:00:00", "2023-01-01 00:00:00", -1),
        ("2023-03-11 12:00:00", "2023-03-12 12:00:00", 1),
        ("2023-01-01 00:00:00", None, None),
    ],
)
def test_whole_days_between(spark, start, end, days):
    assert one(spark, whole_days_between(ntz(start), ntz(end))) == days


def test_days_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        across_dst = interval_hours(ntz("2023-03-11 12:00:00"), ntz("2023-03-12 12:30:00"))
        assert one(spark, across_dst) == 24.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_interval_hours(spark):
    assert one(spark, interval_hours(ntz("2023-01-01 10:00:00"), ntz("2023-01-01 11:30:00"))) == 1.5
    assert one(spark, interval_hours(ntz("2023-01-01 11:30:00"), ntz("2023-01-01 10:00:00"))) == -1.5
    assert one(spark, interval_hours(ntz("2023-01-01 00:00:00"), ntz("2023-01-01 00:00:00.000036"))) == pytest.approx(1e-8)


def test_surrogate_keys(spark):
    assert one(spark, surrogate_key(F.lit("o1"), F.lit(1))) == "d6deb0c4ae1b1259b4e11dd05bf8d397"
    assert one(spark, surrogate_key(F.lit(None).cast("string"))) == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def test_date_keys(spark):
    assert one(spark, date_key(ntz("2023-01-01 23:59:59"))) == 20230101
    assert one(spark, month_from_date_key(F.lit(20241231))) == dt.date(2024, 12, 1)
    assert one(spark, month_from_date_key(F.lit(None).cast("int"))) is None


@pytest.mark.parametrize("raw, cents", [("1.0050", "1.01"), ("-0.0050", "-0.01"), ("2.0049", "2.00")])
def test_money_rounds_half_away_from_zero(spark, raw, cents):
    assert one(spark, to_money(F.lit(Decimal(raw)))) == Decimal(cents)


def test_money_overflow_fails(spark):
    with pytest.raises(Exception):
        one(spark, to_money(F.lit(Decimal("10000000000.00"))))


def test_dim_date_calendar(spark):
    rows = dim_date(date_spine(spark, "2023-01-01", "2024-07-04")).orderBy("calendar_date").collect()
    assert len(rows) == 915
    assert rows[-1]["calendar_date"] == dt.date(2025, 7, 3)
    first = rows[0]
    assert first["date_key"] == 20230101
    assert first["day_of_week"] == 0 and first["is_weekend"] is True and first["iso_week"] == 52
    assert first["month_name"] == "January  " and first["day_name"] == "Sunday   "
    assert first["quarter"] == 1 and first["day_of_month"] == 1


def test_empty_spine(spark):
    assert date_spine(spark, "2030-01-01", "2020-01-01").count() == 0
