"""Reconciliation and audit jobs for a savings-and-credit cooperative, built on Spark.

The package reads the cooperative's member, account, movement, loan, ledger and card
tables, cross-checks them with DataFrame joins and aggregations, and produces exception
reports, posting batches and analytical views.

Layout:

* ``sources``   – table catalog, readers (Parquet, CSV, JDBC, workbooks) and report writers.
* ``functions`` – ``Column -> Column`` helpers (ID normalization, codes, dates, messages).
* ``operators`` – reusable DataFrame operators (de-duplication, current versions,
  gap-free numbering, skew-safe lag, connected components, rule evaluation).
* ``plans``     – the audits, reviews and views themselves, one function per report.
* ``streaming`` – Structured Streaming jobs over arriving movement rows.
"""

__version__ = "0.1.0"
