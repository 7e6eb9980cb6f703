"""Influence through shared deposits against the solution of the linear system."""

from __future__ import annotations

import numpy as np
import pytest

from coopaudit import jobs
from coopaudit.plans.member_reports import third_party_links
from coopaudit.plans.third_party_influence import third_party_influence
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_influence_solves_the_system(spark, scale):
    t = jobs.tables(spark, f"{data_root()}/{scale}")
    rows = third_party_influence(t).collect()
    place = {r.identification: n for n, r in enumerate(rows)}
    linked = np.zeros((len(rows), len(rows)))
    for link in third_party_links(t).where("src <> dst").collect():
        linked[place[link.src], place[link.dst]] = linked[place[link.dst], place[link.src]] = 1
    assert rows and [r.link_count for r in rows] == linked.sum(0).tolist()
    own = np.array([float(r.own_amount) for r in rows])
    exact = np.linalg.solve(np.eye(len(rows)) - 0.85 * linked / linked.sum(0), 0.15 * own)
    found = np.array([r.influence for r in rows])
    assert own.sum() > 0 and np.allclose(found, exact, rtol=1e-4, atol=1e-6)
    assert found.sum() == pytest.approx(own.sum(), rel=1e-6)
