"""Word-casing, payment and gender mapping, and strict casts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillwright.functions.casts import strict_date, strict_number, strict_rounded_int, strict_time
from tillwright.functions.text import clean_label, map_gender, normalize_payment, word_case


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_word_case(spark):
    values = [" in-store ", "B2B", "LOS ANGELES", "returning customer ", "", None, "o'neil-SMITH 2nd", "ÉCOLE éTÉ"]
    got = [r[0] for r in _one_col(spark, values).select(clean_label("v")).collect()]
    assert got == ["In-Store", "B2b", "Los Angeles", "Returning Customer", "", None, "O'Neil-Smith 2nd", "École Été"]


def test_word_case_is_idempotent_and_case_blind(spark):
    values = ["next day", "NEXT DAY", "Next Day", "nExT dAy"]
    df = _one_col(spark, values).select(word_case("v").alias("once"))
    rows = df.select("once", word_case("once").alias("twice")).collect()
    assert {r["once"] for r in rows} == {"Next Day"}
    assert all(r["once"] == r["twice"] for r in rows)


def test_normalize_payment(spark):
    values = ["DebitCard", "paypal", None, "CreditCard", "Debit  Card", "Gift Card", " credit card ", "Bank transfer", "cash"]
    got = [r[0] for r in _one_col(spark, values).select(normalize_payment("v")).collect()]
    assert got == [
        "Debit Card",
        "PayPal",
        "Unknown",
        "Creditcard",
        "Debit Card",
        "Gift Card",
        "Credit Card",
        "Bank Transfer",
        "Cash",
    ]


def test_map_gender(spark):
    values = ["female", " MALE ", "x", "M", "non binary", "Non-Binary", None]
    got = [r[0] for r in _one_col(spark, values).select(map_gender("v")).collect()]
    assert got == ["Female", "Male", None, None, "Non-Binary", "Non-Binary", None]


def test_strict_casts_accept_valid_literals(spark):
    df = spark.createDataFrame([(" 3 ", "28.5", "2024-11-29", "9:04:05", "41.0")], "q string, inv string, d string, t string, a string")
    row = df.select(
        strict_number(F.col("q"), "int", "q").alias("q"),
        strict_rounded_int(F.col("inv"), "inv").alias("inv"),
        strict_date(F.col("d"), "d").alias("d"),
        strict_time(F.col("t"), "t").alias("t"),
        strict_number(F.col("a"), "decimal(9,2)", "a").alias("a"),
    ).first()
    assert row["q"] == 3
    assert row["inv"] == 29
    assert str(row["d"]) == "2024-11-29"
    assert row["t"] == "09:04:05"
    assert row["a"] == Decimal("41.00")


def test_strict_casts_keep_null(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(strict_number(F.col("v"), "int", "v")).first()[0] is None


@pytest.mark.parametrize(
    "value,build",
    [
        ("2.0", lambda c: strict_number(c, "int", "quantity")),
        ("abc", lambda c: strict_number(c, "decimal(12,2)", "unit_price")),
        ("2024-02-30", lambda c: strict_date(c, "order_date")),
        ("2024", lambda c: strict_date(c, "order_date")),
        ("25:00:00", lambda c: strict_time(c, "order_time")),
    ],
)
def test_strict_casts_fail_the_job(spark, value, build):
    df = spark.createDataFrame([(value,)], "v string")
    with pytest.raises(PySparkException):
        df.select(build(F.col("v"))).collect()
