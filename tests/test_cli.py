"""The command-line entry points write dated reports and batches."""

from __future__ import annotations

import datetime as dt

from coopaudit import cli
from coopaudit.plans.guarantee_layout import UPLOAD_COLUMNS
from coopaudit.sources import Tables
from tests.conftest import data_root


def test_entry_points_write_named_outputs(spark, tmp_path):
    t = Tables.parquet(spark, f"{data_root()}/sf0.001")
    out = str(tmp_path)
    start, end = dt.date(2024, 10, 1), dt.date(2024, 12, 31)
    path = cli.unexplained_deposits(t, out, start, end)
    assert path.endswith("unexplained_deposits/2024-10-01_2024-12-31")
    assert spark.read.parquet(path).count() == cli.deposit_reviews.unexplained_deposits(t, start, end).count()
    reports = cli.member_activity(t, out, start, end)
    assert [p.rsplit("/", 2)[1] for p in reports] == ["member_activity_min_1_movements", "member_activity_min_4_movements"]
    assert {r.min_movements for r in spark.read.parquet(reports[1]).select("min_movements").distinct().collect()} <= {4}
    batch = cli.card_fee_batch(t, out, dt.date(2024, 12, 1), end)
    lines = [line for part in sorted((tmp_path / "card_fee_batch" / "2024-12-31").glob("part-*")) for line in part.read_text().splitlines()]
    assert all(len(line.split(",")) == 14 for line in lines)
    assert [int(line.split(",")[0]) for line in lines] == list(range(1, len(lines) + 1))
    template = spark.read.option("header", "true").csv(cli.guarantee_template(t, out, start, end, end))
    assert template.columns == [name for name, _ in UPLOAD_COLUMNS]
    assert len(template.columns) == 45 and template.columns[44] == "Observaciones"
    assert batch
