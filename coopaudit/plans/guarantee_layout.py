"""The guarantee fund's upload file: its headings in file order, and what fills each.

The headings are fixed by the fund and written unchanged. Columns that the cooperative does
not fill (agreement, surnames kept apart, collateral, commission, co-signers, remarks) are
written empty, in their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Heading of each upload column, with the column of the guarantee rows that fills it.
UPLOAD_COLUMNS: list[tuple[str, str | None]] = [
    ("Numero de Convenio", None),
    ("Tipo de identificación", "id_type_code"),
    ("Identificación del cliente (C.C / DNI / NIT / RUC)", "identification"),
    ("Género del cliente", "gender_code"),
    ("Edad", "age_band"),
    ("Nombre Persona Natural / Jurídica", "full_name"),
    ("Teléfono del cliente", "phone"),
    ("Apellidos Persona Natural / Jurídica", None),
    ("Celular del cliente", "phone"),
    ("Correo electrónico cliente", "email"),
    ("Dirección del cliente", "address"),
    ("Ciudad/Provincia/Municipio", "city"),
    ("CIUU", "industry_code"),
    ("Numero de pagare", None),
    ("Departamento/Región", "department"),
    ("Número/Referencia del crédito", "loan_number"),
    ("Sucursal de desembolso", "branch_name"),
    ("Mes de desembolso", "disbursement_month"),
    ("Valor/ Importe del crédito", "principal"),
    ("Fecha de desembolso", "disbursement_date"),
    ("Fecha vencimiento", "final_maturity_date"),
    ("Portafolio", None),
    ("Prenda", None),
    ("hipoteca", None),
    ("Tipo_crédito", "credit_line"),
    ("Valor/ Importe cuota", "instalment"),
    ("tasa interes nominal anual", None),
    ("Plazo", "term_months"),
    ("Tasa interés efectiva anual", "effective_annual_rate"),
    ("Periodo Gracia", "grace_months"),
    ("Tipo de cuota", None),
    ("Amortización cuota", "periodicity"),
    ("Tipo de amortización de la cuota", None),
    ("Porcentaje Comision", None),
    ("Valor/Importe comisión", None),
    ("Valor/Importe Impuesto de comision", None),
    ("Valor/Importe Total comisión", None),
    ("Identificación codeudor C.C / DNI / NIT / RUC", None),
    ("Codeudor nombre Persona Natural / Jurídica", None),
    ("Codeudor apellidos", None),
    ("Codeudor Teléfono móvil", None),
    ("Codeudor dirección", None),
    ("Codeudor Provincia/Ciudad/Municipio", None),
    ("Codeudor Departamento / Región", None),
    ("Observaciones", None),
]


def upload_layout(rows: DataFrame) -> DataFrame:
    """Guarantee rows in upload order, with the unfilled upload columns as empty text."""
    return rows.select(
        *[(F.col(source) if source else F.lit(None).cast("string")).alias(heading) for heading, source in UPLOAD_COLUMNS]
    )
