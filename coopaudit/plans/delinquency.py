"""Arrears prediction: which active loans will be more than 30 days overdue three months on.

Features describe a loan at a cut-off month end using only data dated up to that cut-off:
the loan's own terms, the borrower's age, and the loan's current position at the
cut-off. A logistic regression (Spark ML, trained on the executors) learns from an
earlier cut-off whose outcome is already known, and scores loans at a later cut-off. Whether a
loan was restructured is left out: the loan table doesn't say when.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopaudit.functions import as_date
from coopaudit.plans.common import conform
from coopaudit.plans.views import current_positions
from coopaudit.sources import Tables

FEATURES = [
    "days_overdue_log",
    "overdue_instalments",
    "in_arrears",
    "to_current_ratio",
    "balance_ratio",
    "term_months",
    "monthly_rate",
    "months_on_book",
    "borrower_age",
    "is_company",
]

LOAN_DELINQUENCY_SCORES = "loan_id bigint, probability double"


def loan_features(t: Tables, cutoff: dt.date) -> DataFrame:
    """One feature row per loan with a position at ``cutoff``; reads no position dated later."""
    day = as_date(cutoff)
    positions = current_positions(t, cutoff).select(
        "loan_id", "days_overdue", "overdue_instalments", "balance", "amount_to_current"
    )
    loans = t.loans.select(
        "loan_id", "member_id", "principal", "term_months", "monthly_rate", "start_date"
    )
    members = t.members.select("member_id", "birth_date", "legal_type")
    rows = positions.join(loans, "loan_id").join(members, "member_id", "left")
    principal = F.col("principal").cast("double")
    balance = F.col("balance").cast("double")
    return rows.select(
        "loan_id",
        F.log1p(F.greatest(F.col("days_overdue"), F.lit(0)).cast("double")).alias("days_overdue_log"),
        F.col("overdue_instalments").cast("double").alias("overdue_instalments"),
        (F.col("days_overdue") > 0).cast("double").alias("in_arrears"),
        F.coalesce(F.col("amount_to_current").cast("double") / F.greatest(balance, F.lit(1.0)), F.lit(0.0)).alias("to_current_ratio"),
        F.coalesce(balance / F.greatest(principal, F.lit(1.0)), F.lit(0.0)).alias("balance_ratio"),
        F.coalesce(F.col("term_months").cast("double"), F.lit(0.0)).alias("term_months"),
        F.coalesce(F.col("monthly_rate"), F.lit(0.0)).alias("monthly_rate"),
        F.coalesce(F.months_between(day, F.col("start_date")), F.lit(0.0)).alias("months_on_book"),
        F.coalesce((F.year(day) - F.year("birth_date")).cast("double"), F.lit(40.0)).alias("borrower_age"),
        (F.col("legal_type") == "02").cast("double").alias("is_company"),
    ).na.fill(0.0, FEATURES)


def outcome(t: Tables, at: dt.date, days: int = 30) -> DataFrame:
    """Label per loan with a position at ``at``: 1.0 when more than ``days`` overdue."""
    return current_positions(t, at).select(
        "loan_id", (F.col("days_overdue") > days).cast("double").alias("label")
    )


def train_delinquency_model(t: Tables, feature_date: dt.date, label_date: dt.date, model_path: str) -> PipelineModel:
    """Fit on loans with positions at both dates and save the fitted model to ``model_path``."""
    training = loan_features(t, feature_date).join(outcome(t, label_date), "loan_id")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(training)
    model.write().overwrite().save(model_path)
    return model


def score_loans(t: Tables, model: PipelineModel, cutoff: dt.date) -> DataFrame:
    """Probability of more than 30 days overdue three months after ``cutoff``, per loan
    with a position at ``cutoff``."""
    scored = model.transform(loan_features(t, cutoff))
    rows = scored.select("loan_id", vector_to_array("probability")[1].alias("probability"))
    return conform(rows, LOAN_DELINQUENCY_SCORES)


def loan_delinquency_model(
    t: Tables,
    model_path: str,
    train_features: dt.date = dt.date(2024, 7, 31),
    train_label: dt.date = dt.date(2024, 10, 31),
    score_date: dt.date = dt.date(2024, 9, 30),
) -> DataFrame:
    """Train on (``train_features`` → ``train_label``), save the model, and score every loan with
    a position at ``score_date``. No position after these dates is read."""
    train_delinquency_model(t, train_features, train_label, model_path)
    return score_loans(t, PipelineModel.load(model_path), score_date)
