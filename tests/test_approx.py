"""Approximate aggregates against exact answers and their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tarmac.plans import batch
from tests.helpers import duck_rows


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_distinct_destinations_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(duck_rows(folder, "SELECT origin, count(DISTINCT dest) FROM flights WHERE cancelled = 0 GROUP BY origin"))
    got = {r.airport: r.destinations for r in batch.approx_distinct_destinations_job(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[a] - exact[a]) / exact[a] for a in exact]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_route_quantiles_within_rank_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    values = defaultdict(list)
    for o, d, v in duck_rows(folder, "SELECT origin, dest, arr_delay FROM flights WHERE cancelled = 0 AND arr_delay IS NOT NULL"):
        values[(o, d)].append(v)
    got = batch.approx_route_delay_quantiles_job(spark, folder).collect()
    assert {(r.origin, r.destination) for r in got} == set(values)
    for r in got:
        xs = sorted(values[(r.origin, r.destination)])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_busiest_airports_within_bounds(spark, tables_dir):
    exact = duck_rows(tables_dir, batch.AIRPORT_POPULARITY_SQL)
    totals = dict(exact)
    t10 = exact[min(9, len(exact) - 1)][1]
    got = batch.approx_busiest_airports_job(spark, tables_dir).collect()
    assert len(got) == min(10, len(exact)) and len({r.airport for r in got}) == len(got)
    for r in got:
        assert abs(r.total - totals[r.airport]) <= 0.01 * totals[r.airport]
        assert totals[r.airport] >= 0.98 * t10
    must = {a for a, t in exact if t > 1.02 * t10}
    assert must <= {r.airport for r in got}
