"""Business constants of the reviews: product names, codes, thresholds and channels.

Values that must match the institution's own codes are stated here once. Thresholds are
also function parameters, because different reviews use different amounts for the same
kind of rule.
"""

from __future__ import annotations

import datetime as dt

# Product names as stored in the product catalog.
ORDINARY_CONTRIBUTIONS = "APORTES ORDINARIOS"
CAMPAIGN_CONTRIBUTIONS = "APORTES CAMPAÑA"
MONTHLY_PLAN = "PLAN APORTES MENSUAL"

# Product classifications: member contributions, savings, contribution plans,
# contractual and term deposits, loans.
CONTRIBUTIONS_CLASS = "AT"
SAVINGS_CLASS = "AH"
TERM_DEPOSIT_CLASS = "CD"

# Product-id ranges: contractual and term products reviewed for early cancellation,
# and term deposits that list third-party co-holders.
EARLY_CANCELLATION_PRODUCTS = (41, 47)
THIRD_PARTY_DEPOSIT_PRODUCTS = (46, 49)

# Channel of automatic contribution capitalization (not a member deposit).
CAPITALIZATION_CHANNEL = "Capitalización Aportes"

# Member-facing channels counted as member activity.
MEMBER_CHANNELS = (
    "Caja",
    "Debito Automatico",
    "Distribución de Fondos",
    "Distribuciones",
    "Internet Banking",
    "PDA",
    "Red",
    "Red Reexpedicion",
)
TELLER_CHANNEL = "Caja"
# Internal transfers count as activity unless their document type is one of these.
INTERNAL_TRANSFER_CHANNEL = "Traslados Internos"
EXCLUDED_TRANSFER_DOCUMENTS = (
    "Cobro Cuota de Manejo TD",
    "Liquidacion Intereses Depositos",
    "Retiro de Clientes",
    "Reversos Depositos",
    "Reversos Taquilla",
)

# Sub-ledger account codes: admission fee, VAT on the admission fee.
ADMISSION_FEE_ACCOUNT = 42300501
ADMISSION_VAT_ACCOUNT = 2440100101
# Sub-ledger account of the members' contributions.
CONTRIBUTIONS_ACCOUNT = 31050501
VAT_RATE = "0.19"
VAT_TOLERANCE = 20

# Loan statuses.
LOAN_ACTIVE = "0"
LOAN_CLOSED = "7"

# Account statuses.
ACTIVE = "Activo"
PENDING = "Pendiente"

# Card-fee statuses and posting-batch transaction codes.
FEE_NOT_PROCESSED = "No Procesado"
# Result of a card-fee charge that went through, in lower case.
CHARGE_APPLIED = "aplicado"
FEE_HEADER_TRX = "0972"
FEE_DETAIL_TRX = "0700"

# Plan statuses.
PLAN_UP_TO_DATE = "Al dia"
PLAN_IN_ARREARS = "Atrasado"

# Member statuses.
MEMBER_ACTIVE = "Activo"
MEMBER_INACTIVE = "Inactivo"

# Default review window of the quarterly reviews, and the year of the yearly ones.
REVIEW_START = dt.date(2024, 10, 1)
REVIEW_END = dt.date(2024, 12, 31)
YEAR_START = dt.date(2024, 1, 1)
YEAR_END = dt.date(2024, 12, 31)
