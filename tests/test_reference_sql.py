"""Every report with reference SQL returns the same rows as that SQL in DuckDB, on the
regular tables and on the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from coopaudit import jobs
from coopaudit.plans.sql import reference_sql, reference_sql_names
from tests.compare import duckdb_over, rows_differ
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_report_matches_reference_sql(spark, name, scale):
    root = f"{data_root()}/{scale}"
    report = getattr(jobs, name)(spark, root)
    con = duckdb_over(root)
    sql = con.sql(reference_sql(name))
    assert report.columns == sql.columns, f"columns differ: {report.columns} vs {sql.columns}"
    problems = rows_differ(report.collect(), sql.fetchall(), report.columns)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", ["loan_arrears", "borrower_savings", "busiest_accounts"])
def test_ordered_reports_keep_the_reference_order(spark, name):
    root = f"{data_root()}/odd"
    report = getattr(jobs, name)(spark, root).collect()
    sql = duckdb_over(root).sql(reference_sql(name)).fetchall()
    assert [tuple(r) for r in report] == [tuple(r) for r in sql]
