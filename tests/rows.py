"""Building small typed DataFrames for tests: every row is written out in the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from coopaudit.sources import Tables
from coopaudit.sources.schemas import TABLE_SCHEMAS


def D(value) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.01"))


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Rows of a stored table given as dicts; missing columns are NULL."""
    schema = TABLE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def catalog(spark: SparkSession, **tables: list[dict]) -> Tables:
    """A Tables catalog of hand-built rows; tables not given are empty."""
    return Tables.of(spark, **{name: frame(spark, name, rows) for name, rows in tables.items()})


PRODUCTS = [
    {"product_id": 11, "product_name": "APORTES ORDINARIOS", "product_type": "Aportes", "classification": "AT"},
    {"product_id": 12, "product_name": "APORTES CAMPAÑA", "product_type": "Aportes", "classification": "AT"},
    {"product_id": 21, "product_name": "AHORRO A LA VISTA", "product_type": "Ahorro", "classification": "AH"},
    {"product_id": 31, "product_name": "PLAN APORTES MENSUAL", "product_type": "Ahorro programado", "classification": "AP"},
    {"product_id": 41, "product_name": "CAPR - CUENTA AHORRO PROGRAMADO", "product_type": "Ahorro contractual", "classification": "CD"},
    {"product_id": 46, "product_name": "CDAT MAYOR A 90 DIAS", "product_type": "Deposito a termino", "classification": "CD"},
    {"product_id": 62, "product_name": "CREDITO CON APORTES", "product_type": "Consumo", "classification": "CR"},
    {"product_id": 61, "product_name": "CREDITO CONSUMO LIBRE INVERSION", "product_type": "Consumo", "classification": "CR"},
]

BRANCHES = [
    {"branch_id": 100, "branch_code": "R01", "branch_name": "REGIONAL CENTRO", "parent_id": None, "city_code": "05-001"},
    {"branch_id": 200, "branch_code": "001", "branch_name": "SUCURSAL UNO", "parent_id": 100, "city_code": "05001"},
    {"branch_id": 201, "branch_code": "002", "branch_name": "SUCURSAL DOS", "parent_id": None, "city_code": "05-002"},
]
