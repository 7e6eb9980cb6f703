"""Column functions: ID normalization, codes, dates and list handling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from coopaudit.functions import (
    age_band,
    arrears_bucket,
    city_part,
    department_code,
    elapsed_months,
    gender_code,
    id_outcome,
    id_type_code,
    loan_type_label,
    non_empty_items,
    normalize_id,
)


def evaluate(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_id_accepts_digits_with_zero_decimals(spark):
    raw = [" 0012.0 ", "12", "12.0", "012", "000", "0", "12.00", "10011178.0", " 10007596 "]
    assert evaluate(spark, raw, normalize_id) == ["12", "12", "12", "12", "0", "0", "12", "10011178", "10007596"]


def test_normalize_id_rejects_everything_else(spark):
    raw = ["12.5", "AB1", "", "N/A", None, "1 2", "12.", ".0", "-12", "12.0.0", "１２"]
    assert evaluate(spark, raw, normalize_id) == [None] * len(raw)


def test_id_outcome(spark):
    assert evaluate(spark, ["12", " 12", "012", "12.0", "N/A", None], id_outcome) == [
        "clean", "normalized", "normalized", "normalized", "invalid", "invalid",
    ]


def test_age_band_boundaries(spark):
    ages = [None, 0, 19, 20, 29, 30, 39, 40, 49, 50, 59, 60, 99]
    assert evaluate(spark, ages, age_band, "int") == [99, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6]


def test_gender_and_id_type_codes(spark):
    assert evaluate(spark, ["Masculino", "Femenino", "No informa", "", None, "masculino"], gender_code) == [1, 2, 3, 3, 3, 3]
    assert evaluate(spark, ["CEDULA DE CIUDADANIA", "NIT", None], id_type_code) == ["1", "NIT", None]


def test_location_code_split(spark):
    codes = ["63-001", "63001", None, "6"]
    assert evaluate(spark, codes, department_code) == ["63", "63", None, "6"]
    assert evaluate(spark, codes, city_part) == ["001", "01", None, ""]


def test_loan_type_label_ignores_case(spark):
    assert evaluate(spark, ["c", "C", "l", "h", "m", "x", None], loan_type_label) == [
        "consumo", "consumo", "comercial", "hipotecario", "microcrédito", None, None,
    ]


def test_arrears_buckets(spark):
    days = [0, 1, 30, 31, 60, 61, 90, 91, 180, 181, 1000]
    assert evaluate(spark, days, arrears_bucket, "int") == [
        "0", "1-30", "1-30", "31-60", "31-60", "61-90", "61-90", "91-180", "91-180", ">180", ">180",
    ]


def test_elapsed_months_rounds_half_to_even(spark):
    cutoff = dt.date(2024, 12, 31)
    starts = [cutoff - dt.timedelta(days=d) for d in (365, 0, 15, 46)]
    df = spark.createDataFrame([(s,) for s in starts], "s date")
    got = [r[0] for r in df.select(elapsed_months(F.col("s"), F.lit(cutoff))).collect()]
    # 365 days is 11.99 mean months; 15 days is 0.49; 46 days is 1.51.
    assert got == [12, 0, 0, 2]


def test_list_items_are_trimmed_and_empty_ones_skipped(spark):
    got = evaluate(spark, ["a , ,b,", " x ", None, ",,"], non_empty_items)
    assert got == [["a", "b"], ["x"], None, []]
