"""Code lists and recodings used by reports and upload layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan type codes and their labels, compared without case.
LOAN_TYPE_LABELS = {"c": "consumo", "l": "comercial", "h": "hipotecario", "m": "microcrédito"}


def decode(col: Column, mapping: dict, default: Column | None = None) -> Column:
    """``CASE col WHEN k THEN v ... END``; unmatched values give ``default`` (NULL)."""
    expr = None
    for key, value in mapping.items():
        expr = (F.when if expr is None else expr.when)(col == F.lit(key), F.lit(value))
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def loan_type_label(loan_type: Column) -> Column:
    return decode(F.lower(loan_type), LOAN_TYPE_LABELS)


def id_type_code(id_type: Column) -> Column:
    """Upload code of the ID type: '1' for a citizen ID card, else the label itself."""
    return F.when(id_type == F.lit("CEDULA DE CIUDADANIA"), F.lit("1")).otherwise(id_type)


def gender_code(gender: Column) -> Column:
    """1 male, 2 female, 3 anything else including unknown."""
    return (
        F.when(gender == F.lit("Masculino"), F.lit(1))
        .when(gender == F.lit("Femenino"), F.lit(2))
        .otherwise(F.lit(3))
    ).cast("int")


def age_band(age: Column) -> Column:
    """<20 → 1, 20–29 → 2, 30–39 → 3, 40–49 → 4, 50–59 → 5, ≥60 → 6, unknown → 99."""
    return (
        F.when(age.isNull(), F.lit(99))
        .when(age < 20, F.lit(1))
        .when(age < 30, F.lit(2))
        .when(age < 40, F.lit(3))
        .when(age < 50, F.lit(4))
        .when(age < 60, F.lit(5))
        .otherwise(F.lit(6))
    ).cast("int")


def department_code(city_code: Column) -> Column:
    """Department part of a location code: its first two characters."""
    return F.substring(city_code, 1, 2)


def city_part(city_code: Column) -> Column:
    """City part of a location code: the characters from the fourth on (``63-001`` → ``001``)."""
    return F.substr(city_code, F.lit(4))


def arrears_bucket(days_overdue: Column) -> Column:
    """Arrears aging bucket of a days-overdue figure."""
    return (
        F.when(days_overdue.isNull(), F.lit(None))
        .when(days_overdue <= 0, F.lit("0"))
        .when(days_overdue <= 30, F.lit("1-30"))
        .when(days_overdue <= 60, F.lit("31-60"))
        .when(days_overdue <= 90, F.lit("61-90"))
        .when(days_overdue <= 180, F.lit("91-180"))
        .otherwise(F.lit(">180"))
    )


def contact_class(col: Column) -> Column:
    """Contact class compared without case or surrounding spaces."""
    return F.upper(F.trim(col))
