"""Amounts with more digits than the stored types hold. All lines are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimflow.functions.parsing import grouped_amount, parse_exact_number


def test_long_amounts_are_shown_as_given(spark):
    amounts = ["123456.785", "1234567890123456789012345678.5", " 0001" + "0" * 30, "100000000000000000000000000.999"]
    rows = spark.createDataFrame([(a,) for a in amounts], "amount string")
    shown = [row[0] for row in rows.select(grouped_amount(F.col("amount"), parse_exact_number(F.col("amount")))).collect()]
    assert shown == [
        "123,456.78",
        "1,234,567,890,123,456,789,012,345,678.50",
        "1" + ",000" * 10 + ".00",
        "100" + ",000" * 8 + ".99",
    ]
