"""Spanning forests don't depend on how many edges one task may hold."""

import os

import pytest

from tessera.plans import graphs

from conftest import data_root


def test_forests_agree_under_every_budget(spark):
    tables = os.path.join(data_root(), "odd")
    rows = graphs.forest_budget_invariance(spark, tables, (40, 1_000_000)).collect()
    wanted = {r["dataset"]: r for r in graphs.spanning_forest_all_datasets(spark, tables).collect()}
    assert {(r["dataset"], r["budget"]) for r in rows} == {(d, b) for d in wanted for b in (40, 1_000_000)}
    for r in rows:
        assert r["same_edges"] and r["forest_edges"] == wanted[r["dataset"]]["forest_edges"]
        assert r["total_weight"] == pytest.approx(wanted[r["dataset"]]["total_weight"])
    with pytest.raises(ValueError, match="at least 1"):
        graphs.forest_budget_invariance(spark, tables, (0, 5))
