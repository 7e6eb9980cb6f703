"""The table catalog: typed empty tables, replacement and repeat-free declarations."""

from __future__ import annotations

import pytest

from coopaudit.sources import Tables
from coopaudit.sources.schemas import MOVEMENTS
from tests.conftest import data_root


def test_missing_tables_are_empty_with_their_schema(spark):
    t = Tables.of(spark)
    assert t.movements.count() == 0 and t.movements.schema == MOVEMENTS
    with pytest.raises(KeyError):
        t.table("no_such_table")


def test_with_table_replaces_one_table_and_keeps_declarations(spark):
    t = Tables.parquet(spark, f"{data_root()}/sf0.001", unique={"movements"})
    replaced = t.with_table("movements", t.movements.limit(3))
    assert replaced.movements.count() == 3
    assert t.movements.count() > 3
    assert replaced.is_unique("movements") and not replaced.is_unique("ledger_lines")


def test_paths_point_single_tables_elsewhere(spark, tmp_path):
    root = f"{data_root()}/sf0.001"
    spark.read.parquet(f"{root}/branches.parquet").limit(2).write.parquet(str(tmp_path / "b"))
    t = Tables.parquet(spark, root, paths={"branches": str(tmp_path / "b")})
    assert t.branches.count() == 2 and t.products.count() > 2
