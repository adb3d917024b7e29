"""Mart invariants and delivery schema drift against independent computations."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from helixmart import jobs
from helixmart.plans import marts

from conftest import data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_mart_invariants_match_sql_built_mart(spark, folder):
    got = {r.check_name: (r.failing, r.passed) for r in jobs.mart_invariant_checks(spark, folder).collect()}
    con = duck(folder)
    mart = f"({marts.MART_SQL})"
    extra = con.execute(f"SELECT (SELECT count(*) FROM {mart}) - (SELECT count(*) FROM associations)").fetchall()[0][0]
    sizes = con.execute(f"SELECT count(*) FROM {mart} WHERE evidence_count > 0 "
                        "AND coalesce(len(evidence_details), -1) <> evidence_count").fetchall()[0][0]
    nulls = con.execute(f"SELECT count(*) FROM {mart} WHERE evidence_count = 0 AND (max_evidence_score IS NOT NULL "
                        "OR avg_evidence_score IS NOT NULL OR evidence_sources IS NOT NULL "
                        "OR evidence_details IS NOT NULL)").fetchall()[0][0]
    assert got["extra_rows"] == (extra, extra == 0)
    assert got["details_size"] == (sizes, sizes == 0)
    assert got["no_evidence_nulls"] == (nulls, nulls == 0)
    assert set(got) == {"extra_rows", "details_size", "no_evidence_nulls", "max_ge_avg"}


def test_schema_drift_pairs_columns_ignoring_case(spark, folder):
    delivery = pq.read_schema(f"{folder}/evidence_delivery.parquet")
    evidence = pq.read_schema(f"{folder}/evidence.parquet")
    got = {(r.delivery_column, r.evidence_column): r.status for r in jobs.delivery_schema_drift(spark, folder).collect()}
    ev_by_key = {n.lower(): n for n in evidence.names}
    paired = set()
    for name in delivery.names:
        other = ev_by_key.get(name.lower())
        if other is None:
            assert got[(name, None)] == "only_delivery"
            continue
        paired.add(other)
        status = got[(name, other)]
        same_type = str(delivery.field(name).type) == str(evidence.field(other).type)
        if not same_type:
            assert status == "type_differs"
        else:
            assert status == ("same" if name == other else "case_differs")
    for name in evidence.names:
        if name not in paired:
            assert got[(None, name)] == "only_evidence"
    assert len(got) == len(delivery.names) + len(set(evidence.names) - paired)
