"""Salary, date and blank rules on literal edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from jobsift.functions.text import plain_decimal
from jobsift.operators.listings import SALARY, normalize_salary


def one(spark, col, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(col).collect()]


def test_salary_text(spark):
    # Made-up salary objects for the test.
    rows = [
        '{"displayValue": "", "min": 5, "max": 9, "currency": "IDR"}',
        '{"min": 0, "max": 9, "currency": "IDR"}',
        '{"min": 5, "currency": "IDR"}',
        '{"min": 5, "max": 9}',
        '{"displayValue": "Rp 8 jt", "min": 0}',
        '{"min": 15000000.0, "max": 1.0E7, "currency": ""}',
        '{"min": 5000000.5, "max": 9000000, "currency": "USD"}',
    ]
    col = normalize_salary(F.from_json(F.col("v"), SALARY))
    assert one(spark, col, rows) == ["5-9 IDR", None, None, "5-9", "Rp 8 jt", "15000000-10000000", "5000000.5-9000000 USD"]


def test_plain_decimal(spark):
    assert one(spark, plain_decimal(F.col("v")), ["15000000.0", "1.0E7", "120", "0.50", "abc"]) == [
        "15000000", "10000000", "120", "0.5", None]
